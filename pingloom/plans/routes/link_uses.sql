-- Every use of a link by an archived traceroute, with the delay that the link added.
-- uses: traceroute_hops, hop_replies
WITH delays AS (
    SELECT h.result_id, hop_index, h.hop, responder, min(rtt) FILTER (isfinite(rtt) AND rtt >= 0) AS delay
    FROM traceroute_hops h
    JOIN hop_replies r ON r.result_id = h.result_id AND hop_place = hop_index + 1 AND addr = responder
    GROUP BY ALL
)
SELECT a.result_id, a.responder AS from_addr, b.responder AS to_addr, b.delay - a.delay AS delay
FROM delays a JOIN delays b ON b.result_id = a.result_id AND b.hop_index = a.hop_index + 1
WHERE b.hop = a.hop::BIGINT + 1 AND b.responder <> a.responder
