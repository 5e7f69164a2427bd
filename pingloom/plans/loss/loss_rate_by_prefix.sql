-- uses: records
SELECT array_to_string(string_split(origin, '.')[1:2], '.') AS prefix,
    sum(sent)::BIGINT AS packets_sent, sum(rcvd)::BIGINT AS packets_received,
    (packets_sent - packets_received) / nullif(packets_sent, 0) AS loss_rate
FROM records
WHERE msm_type = 'ping' AND af = 4 AND sent IS NOT NULL AND rcvd IS NOT NULL AND contains(origin, '.')
GROUP BY 1
