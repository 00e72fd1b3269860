-- Per uploader: photo records credited to a locality, distinct localities and distinct years taken.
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
SELECT p.owner_id, count(*)::BIGINT AS n, count(DISTINCT l.locality)::BIGINT AS localities,
       count(DISTINCT CASE WHEN regexp_matches(p.date_taken, '^[0-9]{4}') THEN substring(p.date_taken, 1, 4) END)::BIGINT AS years
FROM photos p JOIN loc l ON p.place_id = l.place_id
GROUP BY p.owner_id
