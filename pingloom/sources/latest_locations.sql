-- The range that holds each of the archive's dotted quads in the newest database.
-- uses: address_locations, dated_ranges
SELECT * FROM address_locations WHERE db_date = (SELECT max(db_date) FROM dated_ranges)
