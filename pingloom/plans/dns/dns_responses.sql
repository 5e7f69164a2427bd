-- uses: dns_attempts
SELECT result_id, attempt, attempts, dst_addr AS destination_address, src_addr AS source_address,
    CASE WHEN dns_result IS NOT NULL THEN 'answered' WHEN dns_error.timeout IS NOT NULL THEN 'timeout'
        WHEN dns_error.socket IS NOT NULL THEN 'socket' ELSE 'unknown' END AS outcome,
    dns_result.rt AS response_time, dns_result.size AS response_size
FROM dns_attempts
