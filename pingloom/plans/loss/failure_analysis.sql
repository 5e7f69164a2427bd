-- uses: flag_failures
SELECT probe_key, time_key, count(*) AS measurements, count(*) FILTER (is_failure) AS failures
FROM flag_failures
GROUP BY ALL
