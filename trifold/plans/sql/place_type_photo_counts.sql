-- Photo records per raw place type.
WITH types AS (
  SELECT place_id, min(place_type) AS place_type FROM places WHERE place_id IS NOT NULL GROUP BY place_id
)
SELECT t.place_type, count(*)::BIGINT AS n,
       count(DISTINCT CASE WHEN t.place_type IS NOT NULL THEN p.place_id END)::BIGINT AS places
FROM photos p LEFT JOIN types t ON p.place_id = t.place_id
GROUP BY t.place_type
