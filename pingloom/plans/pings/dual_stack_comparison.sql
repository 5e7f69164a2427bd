-- uses: judged_pings
WITH families AS (
    SELECT prb_id, c.dst_name AS target, p.af, count(*) AS pings, sum(sent - rcvd) / sum(sent) AS loss,
        median(rtt_avg) FILTER (isfinite(rtt_avg) AND rtt_avg >= 0) AS rtt
    FROM judged_pings p JOIN msm_catalog c USING (msm_id)
    GROUP BY 1, 2, 3
)
SELECT prb_id, target, v4.pings AS pings_v4, v6.pings AS pings_v6, v4.loss AS loss_v4, v6.loss AS loss_v6,
    v4.rtt AS rtt_v4, v6.rtt AS rtt_v6, v6.rtt / nullif(v4.rtt, 0) AS rtt_ratio
FROM families v4 JOIN families v6 USING (prb_id, target)
WHERE v4.af = 4 AND v6.af = 6
