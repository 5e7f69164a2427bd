WITH judged AS (
    SELECT *,
        CASE WHEN unit_id IS NULL THEN 'no_unit'
            WHEN dtime IS NULL OR year(dtime) NOT BETWEEN 2011 AND 2013 THEN 'bad_time'
            WHEN successes IS NULL OR failures IS NULL OR successes < 0 OR failures < 0 THEN 'bad_counts'
            ELSE 'loaded' END AS status
    FROM udp_latency
)
SELECT status, dtime::DATE AS report_day, count(*) AS reports, count(DISTINCT unit_id) AS units,
    (sum(successes) FILTER (status = 'loaded'))::BIGINT AS successes,
    (sum(failures) FILTER (status = 'loaded'))::BIGINT AS failures
FROM judged
GROUP BY 1, 2
