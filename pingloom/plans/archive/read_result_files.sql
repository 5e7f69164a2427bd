-- uses: parsed_lines
SELECT line_id, file_name, status, msm_id, prb_id, ts, af, fw, sent, rcvd, msm_type, origin, dst_addr, rtt_avg,
    (CASE json_type(doc, 'result') WHEN 'ARRAY' THEN json_array_length(doc, 'result') WHEN 'OBJECT' THEN 1 END)::INT
        AS result_entries
FROM parsed_lines
