-- uses: requested_ids
SELECT request_id, msm_id, mentions, msm_id IN (SELECT msm_id FROM msm_catalog) AS in_catalog
FROM requested_ids WHERE mentions > 0
