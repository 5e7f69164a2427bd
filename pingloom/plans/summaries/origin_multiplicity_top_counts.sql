-- uses: pair_result_counts
SELECT msm_type, n_origins,
    (row_number() OVER (PARTITION BY msm_type, n_origins ORDER BY count(*) DESC, result_count))::INT AS place,
    result_count, count(*) AS pairs
FROM pair_result_counts
GROUP BY msm_type, n_origins, result_count
QUALIFY place <= 3
