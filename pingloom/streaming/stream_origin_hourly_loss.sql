SELECT origin, floor(ts / 3600)::BIGINT * 3600 AS hour_start, count(*) AS results, sum(sent)::BIGINT AS packets_sent,
    sum(rcvd)::BIGINT AS packets_received, (packets_sent - packets_received) / nullif(packets_sent, 0) AS loss_rate
FROM probe_results
WHERE ts IS NOT NULL AND sent IS NOT NULL AND rcvd IS NOT NULL
GROUP BY 1, 2
