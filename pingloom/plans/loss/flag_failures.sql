-- uses: records
SELECT line_id,
    coalesce(prb_id::VARCHAR, 'NO_PROBE_ID') AS probe_key, coalesce(ts::VARCHAR, 'NO_TIMESTAMP') AS time_key, msm_type,
    CASE WHEN msm_type = 'ping' THEN sent - rcvd END AS packets_lost,
    packets_lost / nullif(sent, 0) AS loss_rate,
    loss_rate >= 0.1 AS is_failure
FROM records
