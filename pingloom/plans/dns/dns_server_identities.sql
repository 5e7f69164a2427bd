-- uses: dns_attempts
WITH identified AS (
    SELECT *, list_filter(dns_result.answers, lambda a: a.type = 'TXT' AND a.rdata IS NOT NULL)[1] AS answer
    FROM dns_attempts
),
counted AS (
    SELECT dst_addr AS server_addr, lower(answer.name) AS query_name, answer.rdata AS identity_text,
        count(*) AS responses, count(DISTINCT prb_id) AS probes, avg(dns_result.rt) AS mean_rt
    FROM identified
    WHERE answer IS NOT NULL
    GROUP BY ALL
)
SELECT *, responses / sum(responses) OVER (PARTITION BY server_addr, query_name) AS share FROM counted
