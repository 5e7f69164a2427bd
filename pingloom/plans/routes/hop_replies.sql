-- Every reply of every archived traceroute, with its positions in the lists counted from 1.
SELECT result_id, hop_place, entry.hop AS hop, generate_subscripts(entry.replies, 1) AS reply_place,
    unnest(entry.replies).addr AS addr, unnest(entry.replies).rtt AS rtt
FROM (
    SELECT result_id, unnest(hops) AS entry, generate_subscripts(hops, 1) AS hop_place
    FROM probe_results
    WHERE msm_type = 'traceroute'
)
