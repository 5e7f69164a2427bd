-- uses: dotted_quads
WITH classes AS (
    SELECT prb_id, unnest(['length', 'syntax']) AS method,
        unnest([
            CASE WHEN length(origin) BETWEEN 1 AND 6 THEN 'shorter' WHEN length(origin) BETWEEN 7 AND 15 THEN 'ipv4'
                WHEN length(origin) BETWEEN 16 AND 39 THEN 'ipv6' WHEN length(origin) > 39 THEN 'longer' END,
            CASE WHEN contains(origin, ':') THEN 'ipv6' WHEN number IS NOT NULL THEN 'ipv4' END
        ]) AS class
    FROM (SELECT DISTINCT prb_id, origin FROM probe_results WHERE prb_id IS NOT NULL)
    LEFT JOIN dotted_quads ON address = origin
),
probes AS (
    SELECT method, count(*) FILTER (class = 'ipv4') > 0 AS v4, count(*) FILTER (class = 'ipv6') > 0 AS v6,
        count(*) FILTER (class = 'shorter') AS shorter, count(*) FILTER (class = 'longer') AS longer
    FROM classes
    GROUP BY method, prb_id
)
SELECT method, count(*) FILTER (v4 AND NOT v6) AS ipv4_only, count(*) FILTER (v6 AND NOT v4) AS ipv6_only,
    count(*) FILTER (v4 AND v6) AS both_families, count(*) FILTER (NOT v4 AND NOT v6) AS neither,
    coalesce(sum(shorter), 0)::BIGINT AS total_shorter, coalesce(sum(longer), 0)::BIGINT AS total_longer
FROM (VALUES ('length'), ('syntax')) methods(method) LEFT JOIN probes USING (method)
GROUP BY method
