-- Every downloaded line with its status and, for records, the JSON object and its top-level fields.
WITH RECURSIVE layers AS (
    SELECT line_id, 0 AS depth, trim(line_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS body
    FROM result_lines
    UNION ALL
    SELECT line_id, depth + 1, trim(body ->> '$', ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))
    FROM layers
    WHERE starts_with(body, '"') AND json_valid(body)
),
objects AS (
    SELECT line_id, body, CASE WHEN starts_with(body, '{') AND json_valid(body) THEN body END AS doc
    FROM layers
    QUALIFY depth = max(depth) OVER (PARTITION BY line_id)
),
members AS (
    SELECT *,
        list_transform(['msm_id', 'prb_id', 'timestamp', 'af', 'fw', 'lts', 'sent', 'rcvd'], lambda k:
            CASE WHEN json_type(doc, k) IN ('BIGINT', 'UBIGINT') THEN try_cast(doc ->> k AS BIGINT) END) AS integers,
        list_transform(['type', 'from', 'dst_addr'], lambda k:
            CASE WHEN json_type(doc, k) = 'VARCHAR' THEN doc ->> k END) AS strings
    FROM objects
)
SELECT line_id, file_name, doc,
    CASE WHEN doc IS NOT NULL THEN 'record' WHEN regexp_matches(line_text, '[^ \t\n\v\f\r]') THEN 'corrupt'
        ELSE 'blank' END AS status,
    integers[1] AS msm_id, integers[2] AS prb_id, integers[3] AS ts,
    try_cast(integers[4] AS INT) AS af, try_cast(integers[5] AS INT) AS fw, try_cast(integers[6] AS INT) AS lts,
    integers[7] AS sent, integers[8] AS rcvd,
    strings[1] AS msm_type, strings[2] AS origin, strings[3] AS dst_addr,
    CASE WHEN json_type(doc, 'avg') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (doc ->> 'avg')::DOUBLE END AS rtt_avg
FROM members JOIN result_lines USING (line_id)
