-- uses: multihoming_experiment
SELECT census_block, same_isp, sum(shared_hours)::BIGINT AS pair_hours, sum(down_a + down_b)::BIGINT AS lines_down,
    sum(down_both)::BIGINT AS both_down, 1 - lines_down / (2 * pair_hours) AS one_line_availability,
    1 - both_down / pair_hours AS two_line_availability
FROM multihoming_experiment
GROUP BY census_block, same_isp
