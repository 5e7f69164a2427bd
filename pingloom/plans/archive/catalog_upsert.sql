WITH dictionaries AS (
    SELECT file_id, saved_at, CASE WHEN regexp_matches(body, '^\s*\{') AND json_valid(body) THEN body END AS doc
    FROM summary_files
),
members AS (
    SELECT file_id, saved_at, unnest(json_keys(doc)) AS name, unnest(json_extract(doc, '$.*')) AS entry,
        generate_subscripts(json_keys(doc), 1) AS place
    FROM dictionaries
),
newest AS (
    SELECT try_cast(name AS BIGINT) AS msm_id, file_id,
        list_transform(['$.type.name', '$.dst_name', '$.status.name'], lambda p:
            CASE WHEN json_type(entry, p) = 'VARCHAR' THEN entry ->> p END) AS strings,
        list_transform(['$.start_time', '$.stop_time'], lambda p:
            CASE WHEN json_type(entry, p) IN ('BIGINT', 'UBIGINT') THEN try_cast(entry ->> p AS BIGINT) END) AS times
    FROM members
    WHERE regexp_full_match(name, '\d{1,18}') AND json_type(entry) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY msm_id ORDER BY saved_at DESC, file_id DESC, place DESC) = 1
)
SELECT msm_id, strings[1] AS type_name, strings[2] AS dst_name, times[1] AS start_time, times[2] AS stop_time,
    strings[3] AS status_name,
    CASE WHEN msm_id IN (SELECT msm_id FROM msm_catalog) THEN 'replaced' ELSE 'inserted' END AS action, file_id
FROM newest
UNION ALL
SELECT msm_id, msm_kind.name, dst_name, start_time, stop_time, msm_status.name, 'kept', NULL
FROM msm_catalog ANTI JOIN newest USING (msm_id)
