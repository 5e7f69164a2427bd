-- uses: described_results
WITH keyed AS (
    SELECT msm_type, origin, target,
        unnest(['filename', 'measurement_id', 'probe_id', 'timestamp', 'target', 'packets_sent', 'packets_received',
            'loss_rate', 'rtt_avg']) AS attribute,
        unnest([file_name, msm_id::VARCHAR, prb_id::VARCHAR, ts::VARCHAR, target, sent::VARCHAR, rcvd::VARCHAR,
            try_cast(((sent - rcvd) / nullif(sent, 0))::VARCHAR AS DECIMAL(38, 3))::VARCHAR,
            try_cast((CASE WHEN rtt_avg >= 0 THEN rtt_avg END)::VARCHAR AS DECIMAL(38, 3))::VARCHAR]) AS key_text
    FROM described_results
)
SELECT attribute, key_text,
    count(*) FILTER (msm_type = 'ping') AS ping,
    count(*) FILTER (msm_type = 'dns') AS dns,
    count(*) FILTER (msm_type = 'traceroute') AS traceroute,
    count(*) - ping - dns - traceroute AS other,
    count(DISTINCT origin) AS num_origins,
    count(DISTINCT target) AS num_targets
FROM keyed
GROUP BY attribute, key_text
