-- The ten most photographed localities of each year taken.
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
  SELECT l.locality,
         CASE WHEN regexp_matches(p.date_taken, '^[0-9]{4}') THEN substring(p.date_taken, 1, 4) END AS year,
         count(*)::BIGINT AS n
  FROM photos p JOIN loc l ON p.place_id = l.place_id
  GROUP BY ALL
),
r AS (
  SELECT year, row_number() OVER (PARTITION BY year ORDER BY n DESC, locality)::INTEGER AS rank, locality, n
  FROM c WHERE year IS NOT NULL
)
SELECT year, rank, locality, n FROM r WHERE rank <= 10
