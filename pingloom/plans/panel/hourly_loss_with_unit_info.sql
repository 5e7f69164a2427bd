-- uses: unit_hourly_loss, load_unit_info
SELECT unit_id, hour_start, sent, lost, loss_rate, isp, technology, state_code, census_block,
    (((hour_start // 3600 + utc_offset) % 24 + 24) % 24)::INT AS local_hour
FROM unit_hourly_loss LEFT JOIN load_unit_info USING (unit_id)
