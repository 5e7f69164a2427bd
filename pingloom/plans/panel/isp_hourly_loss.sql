-- uses: hourly_loss_with_unit_info
SELECT isp, hour_start, count(*) AS units, sum(h.sent)::BIGINT AS sent, sum(h.lost)::BIGINT AS lost,
    sum(h.lost) / nullif(sum(h.sent), 0) AS loss_rate, count(*) FILTER (h.loss_rate >= 0.1) AS failing_units
FROM hourly_loss_with_unit_info h
GROUP BY isp, hour_start
