-- uses: hop_replies
SELECT result_id, prb_id AS probe_id, af, dst_name AS destination_name, dst_addr AS destination_address,
    src_addr AS source_address, endtime AS end_time, paris_id, packet_size, proto AS protocol,
    coalesce(len(hops), 0)::INT AS total_hops,
    arg_max(rtt, [hop_place, reply_place]) FILTER (rtt IS NOT NULL) AS last_rtt,
    count(rtt) FILTER (hop_place = len(hops)) > 0 AS last_hop_responded,
    count(*) FILTER (hop_place = len(hops) AND addr = dst_addr) > 0 AS destination_ip_responded
FROM probe_results LEFT JOIN hop_replies USING (result_id)
WHERE msm_type = 'traceroute'
GROUP BY ALL
