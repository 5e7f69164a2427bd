-- uses: records, landed_slices
WITH slices AS (
    SELECT msm_id, DATE '1970-01-01' + floor(ts / 86400)::INT AS slice_day, count(*) AS records
    FROM records
    WHERE msm_id IS NOT NULL AND ts BETWEEN -62135596800 AND 253402300799
    GROUP BY ALL
)
SELECT s.msm_id, s.slice_day, year(s.slice_day)::INT AS slice_year, month(s.slice_day)::INT AS slice_month,
    coalesce(c.msm_kind.name, 'unknown') AS msm_type,
    CASE WHEN l.msm_id IS NULL THEN 'landed' ELSE 'skipped' END AS action,
    s.records, CASE WHEN l.msm_id IS NULL THEN s.records ELSE 0 END AS "stored"
FROM slices s
LEFT JOIN msm_catalog c ON c.msm_id = s.msm_id
LEFT JOIN landed_slices l ON l.msm_id = s.msm_id AND l.slice_day = s.slice_day
