-- Edges are kept doubled so that the half steps of a widened range stay whole numbers.
-- uses: pair_result_counts
WITH bins AS (
    SELECT msm_type, n_origins, 2 * least - (least = most)::INT AS lo, 2 * most + (least = most)::INT AS hi,
        unnest(range(50))::INT AS bin
    FROM (SELECT msm_type, n_origins, min(result_count) AS least, max(result_count) AS most
        FROM pair_result_counts GROUP BY ALL)
)
SELECT msm_type, n_origins, bin, (lo + bin * (hi - lo) / 50) / 2 AS bin_lo,
    (lo + (bin + 1) * (hi - lo) / 50) / 2 AS bin_hi,
    count(*) FILTER (least(49, 50 * (2 * result_count - lo) // (hi - lo)) = bin) AS pairs
FROM bins JOIN pair_result_counts USING (msm_type, n_origins)
GROUP BY msm_type, n_origins, bin, lo, hi
