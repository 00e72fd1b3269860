-- Distinct photos and photo records per locality.
WITH loc AS (
  SELECT place_id, min(locality) AS locality
  FROM (
    SELECT place_id,
           CASE WHEN place_type = '7' THEN place_name
                WHEN place_type = '22' THEN substring(place_name, instr(place_name, ',') + 2)
           END AS locality
    FROM places
  ) r
  WHERE place_id IS NOT NULL AND locality IS NOT NULL AND locality <> ''
  GROUP BY place_id
)
SELECT l.locality, count(DISTINCT p.photo_id)::BIGINT AS n, count(*)::BIGINT AS records
FROM photos p JOIN loc l ON p.place_id = l.place_id
GROUP BY l.locality
