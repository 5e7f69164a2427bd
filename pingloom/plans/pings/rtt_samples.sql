-- The valid round-trip time of every archived ping packet that is not a duplicate reply.
SELECT result_id, msm_id, ts, af, origin, packet.rtt AS rtt
FROM (SELECT *, unnest(packets) AS packet FROM probe_results WHERE msm_type = 'ping')
WHERE isfinite(packet.rtt) AND packet.rtt >= 0 AND coalesce(packet.dup, 0) = 0
