-- One row per resolver that an archived DNS result asked.
SELECT result_id, prb_id, 0 AS attempt, 1 AS attempts, dst_addr, src_addr, dns_result, dns_error
FROM probe_results
WHERE msm_type = 'dns' AND resultset IS NULL
UNION ALL
SELECT result_id, prb_id, (place - 1)::INT, len(resultset)::INT, coalesce(entry.dst_addr, dst_addr),
    coalesce(entry.src_addr, src_addr), entry.dns_result, entry.dns_error
FROM (SELECT *, unnest(resultset) AS entry, generate_subscripts(resultset, 1) AS place FROM probe_results)
WHERE msm_type = 'dns'
