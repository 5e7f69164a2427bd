WITH cleaned AS (SELECT * REPLACE (nullif(lower(trim(isp, ' ')), '') AS isp) FROM unit_info WHERE unit_id IS NOT NULL)
SELECT unit_id, entry_id, try_cast(regexp_extract(info_file, '^units\.(\d{4})\.json$', 1) AS INT) AS info_year,
    isp, technology, state_code, census_block, utc_offset, down_mbps,
    count(*) OVER unit AS entries, count(DISTINCT isp) OVER unit AS providers
FROM cleaned
WINDOW unit AS (PARTITION BY unit_id)
QUALIFY entry_id = max(entry_id) OVER unit
