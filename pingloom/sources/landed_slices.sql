-- The measurement days that have a file in the archive.
SELECT DISTINCT try_cast(part.id AS BIGINT) AS msm_id, try_cast(part.stamp AS DATE) AS slice_day
FROM (
    SELECT regexp_extract(file_path, '/(\d{4}-\d\d-\d\d)(?:-\d\d-\d\d)?_[^/]*\.(-?\d+)$', ['stamp', 'id']) AS part
    FROM landed_files
)
