-- uses: landed_slices
WITH lived AS (
    SELECT msm_id, coalesce(msm_kind.name, 'unknown') AS msm_type, unnest(generate_series(
        floor(start_time / 86400)::BIGINT,
        floor(coalesce(stop_time, epoch(DATE '2016-03-03')) / 86400)::BIGINT)) AS day_no
    FROM msm_catalog
),
slices AS (
    SELECT msm_id, DATE '1970-01-01' + day_no::INT AS slice_day, day_no * 86400 AS first_second,
        day_no * 86400 + 86399 AS last_second,
        '/data/results/' || strftime(slice_day, '%Y/%m/%Y-%m-%d_') || msm_type || '.' || msm_id AS file_path
    FROM lived
)
SELECT * FROM slices ANTI JOIN landed_slices USING (msm_id, slice_day)
