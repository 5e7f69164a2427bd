-- uses: judged_pings, latest_locations
SELECT country_code AS cc, count(*) AS results, count(DISTINCT r.prb_id) AS probes, count(failed) AS judged,
    count(*) FILTER (failed) AS failures, failures / nullif(judged, 0) AS failure_rate
FROM probe_results r
LEFT JOIN judged_pings USING (result_id)
LEFT JOIN latest_locations ON address = r.origin
GROUP BY country_code
