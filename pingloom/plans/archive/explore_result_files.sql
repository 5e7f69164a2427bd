-- uses: parsed_lines, records
WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no FROM parsed_lines),
file_types AS (
    SELECT file_name, msm_kind.name AS file_type
    FROM (SELECT DISTINCT ON (file_name) file_name, msm_id FROM records ORDER BY line_id) JOIN msm_catalog USING (msm_id)
    WHERE msm_kind.name IN ('ping', 'dns', 'traceroute')
)
SELECT line_id, file_name, line_no,
    coalesce(file_type, if(coalesce(msm_type, 'dns') IN ('dns', 'not_specified'), 'dns', 'header')) AS layout,
    coalesce(file_type, msm_type, 'not_specified') AS shown_type,
    prb_id AS probe_id, fw AS firmware, origin,
    CASE WHEN layout = 'ping' THEN coalesce(json_array_length(doc, 'result'), 0)
        WHEN layout = 'dns' AND json_type(doc, 'resultset') = 'ARRAY' THEN json_array_length(doc, 'resultset')
        WHEN layout = 'dns' THEN if(json_type(doc, 'result') = 'OBJECT', 1, 0)
    END::INT AS entries
FROM numbered LEFT JOIN file_types USING (file_name)
WHERE status = 'record'
