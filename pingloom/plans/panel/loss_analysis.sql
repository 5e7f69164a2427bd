-- uses: hourly_loss_with_unit_info
SELECT isp, count(*) AS unit_hours, sum(h.sent)::BIGINT AS sent, sum(h.lost)::BIGINT AS lost,
    sum(h.lost) / nullif(sum(h.sent), 0) AS loss_rate,
    coalesce(sum(h.sent) FILTER (local_hour BETWEEN 19 AND 22), 0)::BIGINT AS peak_sent,
    coalesce(sum(h.lost) FILTER (local_hour BETWEEN 19 AND 22), 0)::BIGINT AS peak_lost,
    peak_lost / nullif(peak_sent, 0) AS peak_loss_rate
FROM hourly_loss_with_unit_info h
GROUP BY isp
