-- The home units' reports that have a unit, a time in the study's years and usable packet counts.
SELECT * FROM udp_latency
WHERE unit_id IS NOT NULL AND year(dtime) BETWEEN 2011 AND 2013 AND successes >= 0 AND failures >= 0
