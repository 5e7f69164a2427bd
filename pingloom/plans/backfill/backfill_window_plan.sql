-- uses: requested_ids, landed_slices
WITH wanted AS (
    SELECT request_id, msm_id, unnest(generate_series(
        floor(greatest(r.start_time, c.start_time) / 86400)::BIGINT,
        floor(least(coalesce(end_time, epoch(DATE '2016-03-03')), stop_time) / 86400)::BIGINT)) AS day_no
    FROM requested_ids r JOIN msm_catalog c USING (msm_id)
    WHERE c.start_time IS NOT NULL
),
slices AS (
    SELECT msm_id, DATE '1970-01-01' + day_no::INT AS slice_day, day_no * 86400 AS first_second,
        day_no * 86400 + 86399 AS last_second, count(DISTINCT request_id) AS requests
    FROM wanted
    GROUP BY msm_id, day_no
)
SELECT * FROM slices ANTI JOIN landed_slices USING (msm_id, slice_day)
