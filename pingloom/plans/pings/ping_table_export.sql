-- uses: described_records
SELECT line_id, file_name AS filename, msm_id AS measurement_id, prb_id AS probe_id, ts, target,
    (sent - rcvd) / nullif(sent, 0) AS loss_rate, sent AS packets_sent, rcvd AS packets_received,
    CASE WHEN rtt_avg >= 0 THEN coalesce(try_cast(rtt_avg::VARCHAR AS DECIMAL(18, 3))::DOUBLE, rtt_avg) END AS rtt_avg
FROM described_records
WHERE msm_type = 'ping'
