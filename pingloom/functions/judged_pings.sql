-- Archived pings that sent packets and counted the replies, and whether each lost a tenth or more.
SELECT *, (sent - rcvd) / nullif(sent, 0) >= 0.1 AS failed
FROM probe_results
WHERE msm_type = 'ping' AND sent > 0 AND rcvd IS NOT NULL
