-- uses: records
SELECT origin,
    (sum(sent) FILTER (rcvd IS NOT NULL))::BIGINT AS packets_sent,
    (sum(rcvd) FILTER (sent IS NOT NULL))::BIGINT AS packets_received,
    packets_sent - packets_received AS packets_lost,
    packets_lost / nullif(packets_sent, 0) AS loss_rate
FROM records
GROUP BY origin
