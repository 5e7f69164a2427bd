SELECT msm_id, floor(ts / 3600)::BIGINT * 3600 AS hour_start, count(*) AS pings, sum(sent)::BIGINT AS packets_sent,
    sum(rcvd)::BIGINT AS packets_received, (packets_sent - packets_received) / nullif(packets_sent, 0) AS loss_rate
FROM probe_results
WHERE msm_type = 'ping' AND sent IS NOT NULL AND rcvd IS NOT NULL
    AND epoch_us(fetched_at) - ts::HUGEINT * 1000000 BETWEEN 0 AND 172800000000
GROUP BY 1, 2
