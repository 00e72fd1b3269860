-- Photo records per locality and calendar month taken.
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
SELECT l.locality,
       CASE WHEN regexp_matches(p.date_taken, '^[0-9]{4}-(0[1-9]|1[0-2])') THEN substring(p.date_taken, 6, 2)::INT END AS month,
       count(*)::BIGINT AS n
FROM photos p JOIN loc l ON p.place_id = l.place_id
GROUP BY 1, 2
