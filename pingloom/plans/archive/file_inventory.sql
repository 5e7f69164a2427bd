-- uses: parsed_lines
WITH first_records AS (
    SELECT file_name, msm_id AS file_msm_id FROM parsed_lines WHERE status = 'record'
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_id) = 1
)
SELECT file_name, count(*) AS line_count, count(*) FILTER (status = 'record') AS records, file_msm_id AS msm_id,
    c.msm_kind.name AS type_name, c.dst_name AS target, count(*) FILTER (l.msm_id <> file_msm_id) AS foreign_records
FROM parsed_lines l
LEFT JOIN first_records USING (file_name)
LEFT JOIN msm_catalog c ON c.msm_id = file_msm_id
GROUP BY ALL
