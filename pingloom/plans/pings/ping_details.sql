-- uses: rtt_samples
SELECT result_id, prb_id AS probe_id, fw AS firmware, origin, af, dup AS duplicates,
    CASE WHEN rtt_avg >= 0 THEN rtt_avg END AS rtt_average, rtt_median,
    CASE WHEN rtt_min >= 0 THEN rtt_min END AS rtt_min, CASE WHEN rtt_max >= 0 THEN rtt_max END AS rtt_max,
    sent AS packets_sent, rcvd AS packets_received, packet_size, dst_name AS destination_name,
    dst_addr AS destination_address, step
FROM probe_results
LEFT JOIN (SELECT result_id, median(rtt) AS rtt_median FROM rtt_samples GROUP BY result_id) USING (result_id)
WHERE msm_type = 'ping'
