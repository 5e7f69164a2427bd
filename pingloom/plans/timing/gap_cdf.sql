-- uses: probe_gaps
SELECT gap_s, count(*) AS gaps, (sum(count(*)) OVER (ORDER BY gap_s))::BIGINT AS cumulative,
    cumulative / sum(count(*)) OVER () AS cdf
FROM probe_gaps
GROUP BY gap_s
