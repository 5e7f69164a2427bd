-- uses: judged_pings
WITH pings AS (
    SELECT prb_id, ts, result_id, origin, failed, max(ts) FILTER (NOT failed) OVER (PARTITION BY prb_id) AS last_ok_ts
    FROM judged_pings
    WHERE prb_id IS NOT NULL AND ts IS NOT NULL
)
SELECT prb_id, ts AS last_ts, origin AS last_origin, failed AS is_failing, last_ok_ts,
    count(*) FILTER (last_ok_ts IS NULL OR ts > last_ok_ts) OVER probe AS failures_since,
    min(ts) FILTER (last_ok_ts IS NULL OR ts > last_ok_ts) OVER probe AS failing_since
FROM pings
WINDOW probe AS (PARTITION BY prb_id)
QUALIFY row_number() OVER (probe ORDER BY ts DESC, result_id DESC) = 1
