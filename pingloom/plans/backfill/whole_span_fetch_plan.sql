-- uses: requested_ids, landed_slices
WITH spans AS (
    SELECT msm_id, start_time, stop_time, coalesce(msm_kind.name, 'unknown') AS msm_type,
        DATE '1970-01-01' + floor(start_time / 86400)::INT AS first_day
    FROM (SELECT DISTINCT msm_id FROM requested_ids) LEFT JOIN msm_catalog USING (msm_id)
)
SELECT s.msm_id, start_time AS span_start, stop_time AS span_stop,
    CASE WHEN start_time IS NULL THEN 'no_summary' WHEN l.msm_id IS NOT NULL THEN 'skip' ELSE 'fetch' END AS action,
    CASE WHEN action = 'fetch'
        THEN '/data/results/' || strftime(first_day, '%Y/%m/%Y-%m-%d_') || msm_type || '.' || s.msm_id END AS file_path
FROM spans s LEFT JOIN landed_slices l ON l.msm_id = s.msm_id AND l.slice_day = s.first_day
