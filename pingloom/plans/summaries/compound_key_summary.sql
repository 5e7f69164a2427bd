-- uses: described_records
SELECT prb_id AS probe_id, ts, coalesce(prb_id::VARCHAR, 'None') || ' ; ' || coalesce(ts::VARCHAR, 'None') AS key_text,
    count(*) FILTER (msm_type = 'ping') AS ping,
    count(*) FILTER (msm_type = 'dns') AS dns,
    count(*) FILTER (msm_type = 'traceroute') AS traceroute,
    count(*) - ping - dns - traceroute AS other,
    count(DISTINCT origin) AS num_origins,
    coalesce(string_agg(DISTINCT origin, ';' ORDER BY origin), '') AS origins_list
FROM described_records
GROUP BY prb_id, ts
