WITH sightings AS (
    SELECT msm_id, DATE '1970-01-01' + floor(ts / 86400)::INT AS slice_day, NULL AS size FROM probe_results
    UNION ALL
    SELECT try_cast(part.id AS BIGINT), try_cast(part.stamp AS DATE), size
    FROM (
        SELECT regexp_extract(file_path, '/(\d{4}-\d\d-\d\d)(?:-\d\d-\d\d)?_[^/]*\.(\d+)$', ['stamp', 'id']) AS part,
            max(size_bytes) AS size
        FROM landed_files
        GROUP BY file_path
    )
)
SELECT msm_id, slice_day, count(*) - count(size) AS results, count(size) AS files,
    coalesce(sum(size), 0)::BIGINT AS size_bytes,
    CASE WHEN files = 0 THEN 'no_file' WHEN size_bytes = 0 THEN 'empty_file' WHEN results = 0 THEN 'no_results'
        WHEN files > 1 THEN 'several_files' ELSE 'consistent' END AS finding
FROM sightings
WHERE msm_id IS NOT NULL AND slice_day IS NOT NULL
GROUP BY msm_id, slice_day
