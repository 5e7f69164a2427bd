-- uses: described_results
SELECT floor(ts / 3600)::BIGINT * 3600 AS hour_start, msm_type, count(*) AS results, count(DISTINCT prb_id) AS probes,
    count(*) / sum(count(*)) OVER (PARTITION BY msm_type) AS share
FROM described_results
GROUP BY 1, 2
