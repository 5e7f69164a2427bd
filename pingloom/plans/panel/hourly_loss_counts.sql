-- uses: unit_hourly_loss
SELECT loss_percent, count(*) AS unit_hours, count(DISTINCT unit_id) AS units, sum(sent)::BIGINT AS sent,
    sum(lost)::BIGINT AS lost, sum(count(*)) OVER (ORDER BY loss_percent DESC) / sum(count(*)) OVER () AS share_at_least
FROM (SELECT *, (100 * lost // sent)::INT AS loss_percent FROM unit_hourly_loss WHERE sent > 0)
GROUP BY loss_percent
