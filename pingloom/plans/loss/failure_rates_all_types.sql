-- uses: judged_pings, dns_lookups, traceroute_headers
WITH verdicts AS (
    SELECT result_id, failed FROM judged_pings
    UNION ALL
    SELECT result_id, unanswered FROM dns_lookups
    UNION ALL
    SELECT result_id, NOT destination_ip_responded FROM traceroute_headers WHERE destination_address IS NOT NULL
)
SELECT prb_id, msm_type, count(*) AS results, count(failed) AS judged, count(*) FILTER (failed) AS failures,
    failures / nullif(judged, 0) AS failure_rate
FROM probe_results LEFT JOIN verdicts USING (result_id)
WHERE msm_type IN ('ping', 'dns', 'traceroute')
GROUP BY prb_id, msm_type
