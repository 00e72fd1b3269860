-- The 50 localities with most photo records, ranked.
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
counts AS (
  SELECT l.locality, count(*)::BIGINT AS n
  FROM photos p JOIN loc l ON p.place_id = l.place_id
  GROUP BY l.locality
),
ranked AS (
  SELECT row_number() OVER (ORDER BY n DESC, locality)::INTEGER AS rank, locality, n FROM counts
)
SELECT rank, locality, n FROM ranked WHERE rank <= 50
