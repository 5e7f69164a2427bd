-- uses: dated_ranges
WITH valid AS (SELECT db_file, lo, hi FROM dated_ranges WHERE 0 <= lo AND lo <= hi AND hi <= 4294967295),
stretches AS (
    SELECT db_file, sum(change) OVER in_order AS depth, lead(edge) OVER in_order - edge AS width
    FROM (SELECT db_file, unnest([lo, hi + 1]) AS edge, unnest([1, -1]) AS change FROM valid)
    WINDOW in_order AS (PARTITION BY db_file ORDER BY edge)
),
loaded_databases AS (
    SELECT db_file, db_date,
        (SELECT count(*) FROM valid v WHERE v.db_file = d.db_file) AS loaded,
        (SELECT coalesce(sum(width), 0) FROM stretches s WHERE s.db_file = d.db_file AND depth > 0) AS covered,
        (SELECT coalesce(sum(width), 0) FROM stretches s WHERE s.db_file = d.db_file AND depth > 1) AS covered_twice
    FROM (SELECT DISTINCT db_file, db_date FROM dated_ranges) d
)
SELECT db_file, db_date,
    CASE WHEN db_date IS NULL THEN 'ignored' WHEN db_date = max(db_date) OVER () THEN 'current'
        ELSE 'superseded' END AS status,
    ranges, loaded, ranges - loaded AS rejected, covered::BIGINT AS addresses, covered_twice::BIGINT AS overlap_addresses
FROM (SELECT db_file, count(*) AS ranges FROM geo_ranges GROUP BY db_file) LEFT JOIN loaded_databases USING (db_file)
