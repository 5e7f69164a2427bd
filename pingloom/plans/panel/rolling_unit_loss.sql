-- uses: unit_hourly_loss
SELECT h.unit_id, h.hour_start, count(*) AS hours_seen, sum(w.sent)::BIGINT AS sent_24h,
    sum(w.lost)::BIGINT AS lost_24h,
    lost_24h / nullif(sent_24h, 0) AS loss_24h, count(*) FILTER (w.loss_rate >= 0.1) AS down_hours
FROM unit_hourly_loss h
JOIN unit_hourly_loss w ON w.unit_id = h.unit_id AND w.hour_start BETWEEN h.hour_start - 23 * 3600 AND h.hour_start
GROUP BY h.unit_id, h.hour_start
