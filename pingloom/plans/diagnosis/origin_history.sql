WITH sightings AS (
    SELECT prb_id, CASE WHEN contains(origin, ':') THEN 6 ELSE 4 END AS family, origin, ts, result_id
    FROM probe_results
    WHERE prb_id IS NOT NULL AND ts IS NOT NULL AND origin <> ''
),
moves AS (
    SELECT *, origin IS DISTINCT FROM lag(origin) OVER (PARTITION BY prb_id, family ORDER BY ts, result_id) AS moved
    FROM sightings
),
numbered AS (
    SELECT *, (sum(moved::INT) OVER (PARTITION BY prb_id, family ORDER BY ts, result_id))::INT AS period_no FROM moves
)
SELECT prb_id, family, period_no, origin, min(ts) AS valid_from, max(ts) AS last_seen,
    lead(min(ts)) OVER (PARTITION BY prb_id, family ORDER BY period_no) AS valid_to, count(*) AS results
FROM numbered
GROUP BY prb_id, family, period_no, origin
