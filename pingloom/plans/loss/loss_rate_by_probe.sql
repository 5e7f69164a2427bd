-- uses: records
SELECT prb_id, sum(sent)::BIGINT AS packets_sent, sum(rcvd)::BIGINT AS packets_received,
    (packets_sent - packets_received) / nullif(packets_sent, 0) AS loss_rate
FROM records
WHERE msm_type = 'ping' AND sent IS NOT NULL AND rcvd IS NOT NULL
GROUP BY prb_id
