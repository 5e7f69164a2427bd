-- uses: dated_ranges, address_locations, latest_locations
WITH dated AS (
    SELECT result_id, origin,
        (SELECT db_date FROM (SELECT DISTINCT db_date FROM dated_ranges) WHERE ts IS NOT NULL
         ORDER BY abs(epoch(db_date) / 86400 - floor(ts / 86400)), db_date DESC LIMIT 1) AS db_date
    FROM probe_results
)
SELECT result_id, d.db_date, a.country_code, a.city, l.country_code AS latest_country_code
FROM dated d
LEFT JOIN address_locations a ON a.address = d.origin AND a.db_date = d.db_date
LEFT JOIN latest_locations l ON l.address = d.origin
