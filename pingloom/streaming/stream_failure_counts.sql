-- uses: judged_pings
SELECT coalesce(r.prb_id::VARCHAR, 'NO_PROBE_ID') AS probe_key, floor(r.ts / 3600)::BIGINT * 3600 AS hour_start,
    count(*) AS measurements, count(failed) AS judged, count(*) FILTER (failed) AS failures
FROM probe_results r LEFT JOIN judged_pings USING (result_id)
WHERE r.ts IS NOT NULL
GROUP BY 1, 2
