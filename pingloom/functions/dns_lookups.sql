-- Archived DNS results, and whether no resolver answered.
SELECT *,
    dns_result IS NULL
        AND coalesce(len(list_filter(resultset, lambda a: a.dns_result IS NOT NULL)), 0) = 0 AS unanswered
FROM probe_results
WHERE msm_type = 'dns'
