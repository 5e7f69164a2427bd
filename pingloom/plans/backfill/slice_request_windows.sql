-- uses: requested_ids
WITH spans AS (
    SELECT request_id, msm_id, start_time, coalesce(end_time, epoch(TIMESTAMP '2016-03-03 23:59:59')::BIGINT) AS stop
    FROM requested_ids
),
whole_days AS (
    SELECT request_id, msm_id,
        86400 * unnest(generate_series(floor(start_time / 86400)::BIGINT, floor(stop / 86400)::BIGINT)) AS slice_start
    FROM spans
    WHERE stop - start_time > 86400
),
slices AS (
    SELECT *, slice_start + 86399 AS slice_stop FROM whole_days
    UNION ALL
    SELECT * FROM spans WHERE stop - start_time <= 86400
)
SELECT request_id, msm_id, slice_start, slice_stop,
    strftime(make_timestamp(slice_start * 1000000), '%Y-%m-%d-%H-%M_') || coalesce(msm_kind.name, 'unknown')
        || '.' || msm_id AS file_name
FROM slices LEFT JOIN msm_catalog USING (msm_id)
