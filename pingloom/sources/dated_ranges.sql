-- The IPv4 ranges that belong to a database, with its date.
SELECT *, try_cast(regexp_extract(db_file, '^.+\.(\d{4}-\d{1,2}-\d{1,2})\.dat$', 1) AS DATE) AS db_date
FROM geo_ranges
WHERE db_date IS NOT NULL
