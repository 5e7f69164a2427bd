-- uses: latest_locations
WITH measured AS (
    SELECT a.country_code, rtt_min,
        2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
                * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS km
    FROM probe_results
    JOIN latest_locations a ON a.address = origin
    JOIN latest_locations b ON b.address = dst_addr
    WHERE msm_type = 'ping' AND isfinite(rtt_min) AND rtt_min >= 0
        AND a.latitude + a.longitude + b.latitude + b.longitude IS NOT NULL
)
SELECT country_code, count(*) AS points, avg(rtt_min) AS mean_rtt,
    CASE WHEN max(km) - min(km) >= 1 THEN regr_intercept(rtt_min, km) END AS base_ms,
    CASE WHEN max(km) - min(km) >= 1 THEN regr_slope(rtt_min, km) END AS ms_per_km
FROM measured
GROUP BY country_code
