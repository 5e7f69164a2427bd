-- Downloaded records with their measurement's target and, where they have none of their own, its type.
-- uses: records
SELECT r.* REPLACE (coalesce(r.msm_type, c.msm_kind.name) AS msm_type), c.dst_name AS target
FROM records r LEFT JOIN msm_catalog c ON r.msm_id = c.msm_id
