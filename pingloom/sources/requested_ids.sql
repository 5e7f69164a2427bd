-- Each measurement that a download order names, and how often it does in JSON or in up to 18 digits.
WITH lines AS (
    SELECT request_id, start_time, end_time,
        trim(unnest(string_split(id_list, chr(10))), ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS line
    FROM fetch_requests
),
elements AS (
    SELECT * EXCLUDE (line), unnest(json_extract(
        CASE WHEN starts_with(line, '{') AND json_valid(line) THEN line END, '$.measurements[*]')) AS element
    FROM lines
),
named AS (
    SELECT * EXCLUDE (line), try_cast(line AS BIGINT) AS msm_id, length(line) <= 18 AS is_short
    FROM lines WHERE regexp_full_match(line, '\d+')
    UNION ALL
    SELECT * EXCLUDE (element), try_cast(element::VARCHAR AS BIGINT), true FROM elements
    WHERE json_type(element) IN ('BIGINT', 'UBIGINT')
)
SELECT * EXCLUDE (is_short), count(*) FILTER (is_short) AS mentions FROM named WHERE msm_id IS NOT NULL GROUP BY ALL
