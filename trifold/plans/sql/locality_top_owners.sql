-- The three uploaders with most photo records in each locality.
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
),
c AS (
  SELECT l.locality, p.owner_id, count(*)::BIGINT AS n
  FROM photos p JOIN loc l ON p.place_id = l.place_id
  GROUP BY l.locality, p.owner_id
),
r AS (
  SELECT locality, row_number() OVER (PARTITION BY locality ORDER BY n DESC, owner_id)::INTEGER AS rank, owner_id, n FROM c
)
SELECT locality, rank, owner_id, n FROM r WHERE rank <= 3
