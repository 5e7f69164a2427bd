-- uses: probe_gaps
SELECT bin_start, bin_start + 1 AS bin_end, count(*) AS gaps
FROM (SELECT gap_s - (gap_s = max(gap_s) OVER () AND gap_s > min(gap_s) OVER ())::INT AS bin_start FROM probe_gaps)
GROUP BY bin_start
