-- uses: probe_gaps
WITH commonest AS (SELECT gap_s, count(*) AS n FROM probe_gaps GROUP BY gap_s ORDER BY n DESC, gap_s LIMIT 1)
SELECT count(*) AS gaps,
    quantile_cont(gap_s, 0.1) AS p10, quantile_cont(gap_s, 0.2) AS p20, quantile_cont(gap_s, 0.25) AS p25,
    quantile_cont(gap_s, 0.5) AS p50, quantile_cont(gap_s, 0.75) AS p75, quantile_cont(gap_s, 0.9) AS p90,
    (SELECT gap_s FROM commonest) AS mode_gap, (SELECT n FROM commonest) AS mode_count,
    (count(*) FILTER (gap_s < 30) + count(*) FILTER (gap_s <= 30)
        + bool_or(gap_s = 30)::INT) * 50 / count(*) AS rank_of_30
FROM probe_gaps
