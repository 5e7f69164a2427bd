-- The range that holds each of the archive's dotted quads in each database.
-- uses: dotted_quads, dated_ranges
SELECT address, r.*
FROM dotted_quads JOIN dated_ranges r ON number BETWEEN lo AND hi
QUALIFY row_number() OVER (PARTITION BY address, db_date ORDER BY range_id) = 1
