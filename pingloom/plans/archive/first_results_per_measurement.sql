SELECT msm_id,
    (row_number() OVER (PARTITION BY msm_id ORDER BY ts NULLS LAST, prb_id NULLS LAST, result_id))::INT AS place,
    result_id, ts, prb_id AS probe_id, fw AS firmware, origin, coalesce(msm_type, 'not_specified') AS msm_type
FROM probe_results
WHERE msm_id IS NOT NULL
QUALIFY place <= 5
