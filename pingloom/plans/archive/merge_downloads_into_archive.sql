-- uses: records
WITH all_copies AS (
    SELECT msm_id, prb_id, ts, origin, false AS fresh, result_id AS id, msm_type, lts, sent, rcvd FROM probe_results
    UNION ALL
    SELECT msm_id, prb_id, ts, origin, true, line_id, msm_type, lts, sent, rcvd FROM records
)
SELECT msm_id, prb_id, ts, origin,
    CASE WHEN NOT fresh THEN 'kept' WHEN bool_and(fresh) OVER same THEN 'inserted' ELSE 'replaced' END AS action,
    id AS winner_id, count(*) OVER same AS copies, msm_type, lts, sent, rcvd
FROM all_copies
WHERE msm_id IS NOT NULL AND prb_id IS NOT NULL AND ts IS NOT NULL
WINDOW same AS (PARTITION BY msm_id, prb_id, ts, origin)
QUALIFY row_number() OVER (same ORDER BY fresh DESC, id DESC) = 1
