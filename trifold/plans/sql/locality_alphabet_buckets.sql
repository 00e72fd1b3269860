-- Locality counts in five alphabetic buckets.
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
b AS (
  SELECT locality, n,
         CASE WHEN regexp_matches(substring(locality, 1, 1), '^[A-Ea-e]$') THEN 1
              WHEN regexp_matches(substring(locality, 1, 1), '^[F-Jf-j]$') THEN 2
              WHEN regexp_matches(substring(locality, 1, 1), '^[K-Ok-o]$') THEN 3
              WHEN regexp_matches(substring(locality, 1, 1), '^[P-Tp-t]$') THEN 4
              ELSE 5 END AS bucket
  FROM counts
)
SELECT bucket::INTEGER AS bucket,
       row_number() OVER (PARTITION BY bucket ORDER BY locality)::INTEGER AS pos,
       locality, n
FROM b
