-- Place ids whose gazetteer records disagree in name or type.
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
g AS (
  SELECT place_id, count(*)::BIGINT AS n_records,
         count(DISTINCT place_name)::BIGINT AS n_names,
         count(DISTINCT (place_name, place_type)) AS n_versions
  FROM places WHERE place_id IS NOT NULL GROUP BY place_id
)
SELECT g.place_id, g.n_records, g.n_names, loc.locality
FROM g LEFT JOIN loc ON g.place_id = loc.place_id
WHERE g.n_versions > 1
