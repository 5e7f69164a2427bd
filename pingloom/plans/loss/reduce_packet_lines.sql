WITH counted AS (
    SELECT split_part(task_file, '/', 1) AS job_name,
        regexp_extract(
            trim(line_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
            '^([^\t]*)\t[ \n\v\f\r]*([+-]?\d{1,12})[ \n\v\f\r]*\t[ \t\n\v\f\r]*([+-]?\d{1,12})$',
            ['key_text', 'sent', 'rcvd']) AS line
    FROM packet_lines
)
SELECT job_name, line.key_text AS key_text,
    sum(line.sent::BIGINT)::BIGINT AS packets_sent, sum(line.rcvd::BIGINT)::BIGINT AS packets_received,
    (packets_sent - packets_received) / nullif(packets_sent, 0) AS loss_rate
FROM counted
WHERE line.sent <> ''
GROUP BY 1, 2
