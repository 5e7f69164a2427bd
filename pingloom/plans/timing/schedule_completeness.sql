WITH delivered AS (
    SELECT DISTINCT msm_id, prb_id, ts, interval_s
    FROM probe_results JOIN msm_catalog USING (msm_id)
    WHERE prb_id IS NOT NULL AND interval_s > 0 AND start_time <= ts
),
spaced AS (SELECT *, ts - lag(ts) OVER (PARTITION BY msm_id, prb_id ORDER BY ts) AS gap FROM delivered)
SELECT msm_id, prb_id, count(*) AS rounds, sum(greatest(floor(gap / interval_s + 0.5) - 1, 0))::BIGINT AS missed_rounds,
    max(gap) AS longest_gap_s, rounds / (rounds + missed_rounds) AS completeness
FROM spaced
GROUP BY msm_id, prb_id
