-- uses: judged_pings
WITH paths AS (
    SELECT prb_id, dst_addr, floor(ts / 3600)::BIGINT * 3600 AS hour_start, avg(failed::INT) >= 0.5 AS bad
    FROM judged_pings
    WHERE prb_id IS NOT NULL AND dst_addr IS NOT NULL AND ts IS NOT NULL
    GROUP BY 1, 2, 3
),
compared AS (
    SELECT prb_id, dst_addr, hour_start,
        count(*) OVER probe - 1 AS other_destinations, count(*) FILTER (bad) OVER probe - 1 AS bad_destinations,
        count(*) OVER destination - 1 AS other_probes, count(*) FILTER (bad) OVER destination - 1 AS bad_probes
    FROM paths
    WINDOW probe AS (PARTITION BY prb_id, hour_start), destination AS (PARTITION BY dst_addr, hour_start)
    QUALIFY bad
)
SELECT *, ['neither', 'probe', 'destination', 'both'][
    1 + (other_destinations > 0 AND 2 * bad_destinations >= other_destinations)::INT
    + 2 * (other_probes > 0 AND 2 * bad_probes >= other_probes)::INT] AS suspect
FROM compared
