WITH pings AS (
    SELECT result_id, msm_id, prb_id, ts, rtt_avg
    FROM probe_results
    WHERE msm_type = 'ping' AND isfinite(rtt_avg) AND rtt_avg >= 0
        AND msm_id IS NOT NULL AND prb_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY msm_id, prb_id, ts ORDER BY result_id DESC) = 1
),
centred AS (
    SELECT *, median(rtt_avg) OVER (PARTITION BY msm_id, prb_id) AS median_rtt
    FROM pings
    QUALIFY count(*) OVER (PARTITION BY msm_id, prb_id) >= 10
),
scaled AS (SELECT *, median(abs(rtt_avg - median_rtt)) OVER (PARTITION BY msm_id, prb_id) AS mad FROM centred)
SELECT *, (rtt_avg - median_rtt) / nullif(mad, 0) AS score FROM scaled WHERE score > 10
