-- uses: judged_pings, latest_locations
WITH at_each_level AS (
    SELECT *, unnest([0, 1, 2, 3]) AS depth FROM judged_pings LEFT JOIN latest_locations ON address = origin
)
SELECT ['world', 'country', 'region', 'city'][depth + 1] AS place_level,
    CASE WHEN depth >= 1 THEN country_code END AS country_code,
    CASE WHEN depth >= 2 THEN region_name END AS region_name,
    CASE WHEN depth >= 3 THEN city END AS city,
    count(*) AS pings, count(*) FILTER (failed) AS failures, count(DISTINCT prb_id) AS probes,
    sum(sent - rcvd) / sum(sent) AS loss_rate
FROM at_each_level
GROUP BY 1, 2, 3, 4
