-- uses: records
WITH keyed AS (
    SELECT *, 'by_probe' AS job_name, coalesce(prb_id::VARCHAR, 'None') AS key_text FROM records
    UNION ALL
    SELECT *, 'by_prefix', array_to_string(string_split(origin, '.')[1:2], '.') FROM records
    WHERE af = 4 AND contains(origin, '.')
)
SELECT line_id, job_name,
    concat_ws(chr(9), key_text, coalesce(sent::VARCHAR, 'None'), coalesce(rcvd::VARCHAR, 'None')) AS line_text
FROM keyed
WHERE msm_type = 'ping'
