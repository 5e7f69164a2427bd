-- uses: judged_pings, latest_locations
WITH windowed AS (
    SELECT country_code, sent, rcvd, (floor(ts / 900)::BIGINT - unnest([0, 1, 2, 3])) * 900 AS window_start
    FROM judged_pings JOIN latest_locations ON address = origin
    WHERE ts IS NOT NULL AND country_code IS NOT NULL
)
SELECT country_code, window_start, count(*) AS pings, sum(sent)::BIGINT AS packets_sent,
    sum(sent - rcvd)::BIGINT AS packets_lost, packets_lost / packets_sent AS loss_rate
FROM windowed
GROUP BY 1, 2
HAVING loss_rate >= 0.1
