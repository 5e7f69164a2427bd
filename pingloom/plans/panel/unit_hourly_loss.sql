-- uses: valid_reports
SELECT unit_id, epoch(date_trunc('hour', dtime))::BIGINT AS hour_start, count(*) AS reports,
    sum(successes + failures)::BIGINT AS sent, sum(failures)::BIGINT AS lost, lost / nullif(sent, 0) AS loss_rate
FROM valid_reports
GROUP BY 1, 2
