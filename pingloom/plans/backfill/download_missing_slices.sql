-- uses: backfill_window_plan
WITH tries AS (
    SELECT msm_id, slice_start AS first_second, strlen(coalesce(body, '')) AS size_bytes,
        row_number() OVER (PARTITION BY msm_id, slice_start ORDER BY response_id) AS place,
        CASE WHEN http_status IS NULL THEN 'no_response' WHEN http_status NOT BETWEEN 200 AND 299 THEN 'http_error'
            WHEN content_length <> strlen(coalesce(body, '')) THEN 'incomplete' END AS fault
    FROM service_responses
    QUALIFY place <= 3
),
settled AS (
    SELECT msm_id, slice_day, min(place) FILTER (fault IS NULL) AS success,
        arg_min(size_bytes, place) FILTER (fault IS NULL) AS size_bytes, max(fault) FILTER (place = 3) AS last_fault
    FROM backfill_window_plan LEFT JOIN tries USING (msm_id, first_second)
    GROUP BY ALL
)
SELECT msm_id, slice_day, if(success IS NULL, 'failed', 'fetched') AS status, coalesce(success, 3)::INT AS attempts,
    size_bytes, CASE WHEN success IS NULL THEN coalesce(last_fault, 'no_response') END AS error,
    CASE WHEN success IS NOT NULL THEN
        strftime(slice_day, '%Y/%m/%Y-%m-%d_') || coalesce(msm_kind.name, 'unknown') || '.' || msm_id END AS file_path
FROM settled JOIN msm_catalog USING (msm_id)
