-- uses: hourly_loss_with_unit_info
WITH observed AS (SELECT *, loss_rate >= 0.1 AS down FROM hourly_loss_with_unit_info WHERE sent > 0)
SELECT h.isp, h.technology, count(*) AS observed_hours, count(*) FILTER (h.down) AS down_hours,
    count(*) FILTER (h.down AND earlier.down IS NOT TRUE) AS outages,
    (observed_hours - down_hours) / observed_hours AS availability,
    (observed_hours - down_hours) / nullif(outages, 0) AS mtbf_hours,
    down_hours / nullif(outages, 0) AS mean_down_hours
FROM observed h LEFT JOIN observed earlier ON earlier.unit_id = h.unit_id AND earlier.hour_start = h.hour_start - 3600
GROUP BY h.isp, h.technology
