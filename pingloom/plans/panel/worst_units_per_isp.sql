-- uses: hourly_loss_with_unit_info
WITH units AS (
    SELECT isp, unit_id, sum(sent)::BIGINT AS sent, sum(lost)::BIGINT AS lost
    FROM hourly_loss_with_unit_info GROUP BY ALL
)
SELECT isp, (row_number() OVER (provider ORDER BY lost / sent DESC, unit_id))::INT AS place, unit_id, sent, lost,
    lost / sent AS loss_rate, sum(lost) OVER provider / sum(sent) OVER provider AS isp_loss_rate
FROM units
WHERE sent > 0
WINDOW provider AS (PARTITION BY isp)
QUALIFY place <= 10
