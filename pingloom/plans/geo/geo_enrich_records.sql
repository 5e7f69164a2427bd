-- uses: records, dated_ranges
WITH quads AS (
    SELECT DISTINCT origin, try_cast(string_split(origin, '.') AS BIGINT[]) AS octets
    FROM records
    WHERE regexp_full_match(origin, '\d{1,3}(\.\d{1,3}){3}')
),
matches AS (
    SELECT origin, r.*
    FROM quads JOIN dated_ranges r
        ON ((octets[1] * 256 + octets[2]) * 256 + octets[3]) * 256 + octets[4] BETWEEN lo AND hi
    WHERE list_max(octets) <= 255 AND db_date = (SELECT max(db_date) FROM dated_ranges)
    QUALIFY row_number() OVER (PARTITION BY origin ORDER BY range_id) = 1
)
SELECT line_id, origin, range_id, country_code AS cc, country_name AS country, region_code AS st, region_name AS state,
    city, postal_code AS postcode, latitude AS lat, longitude AS lng, area_code AS areacode, time_zone AS tz,
    metro_code AS metrocode
FROM records LEFT JOIN matches USING (origin)
