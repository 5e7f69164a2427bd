-- uses: loss_rate_by_origin
SELECT origin, packets_sent, packets_received, packets_lost,
    (sign(packets_lost) * sign(packets_sent)
        * ((2000 * abs(packets_lost)::HUGEINT + abs(packets_sent))
            // nullif(2 * abs(packets_sent), 0))) / 1000 AS loss_rate,
    (SELECT count(*) FROM loss_rate_by_origin) AS keys_before,
    count(*) OVER () AS keys_after
FROM loss_rate_by_origin
WHERE packets_sent IS NOT NULL
