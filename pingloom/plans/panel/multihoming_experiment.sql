-- uses: hourly_loss_with_unit_info
WITH observed AS (SELECT *, loss_rate >= 0.1 AS down FROM hourly_loss_with_unit_info WHERE sent > 0)
SELECT a.unit_id AS unit_a, b.unit_id AS unit_b, census_block, a.isp = b.isp AS same_isp, count(*) AS shared_hours,
    count(*) FILTER (a.down) AS down_a, count(*) FILTER (b.down) AS down_b,
    count(*) FILTER (a.down AND b.down) AS down_both,
    1 - down_both / shared_hours AS availability
FROM observed a JOIN observed b USING (census_block, hour_start)
WHERE a.unit_id < b.unit_id
GROUP BY 1, 2, 3, 4
