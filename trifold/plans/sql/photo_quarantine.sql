-- Photo records the photo jobs cannot fully use, with the first reason.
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
known AS (SELECT DISTINCT place_id FROM places WHERE place_id IS NOT NULL),
r AS (
  SELECT p.photo_id, p.place_id, p.date_taken,
         CASE WHEN p.place_id IS NULL THEN 'missing_place'
              WHEN p.place_id NOT IN (SELECT place_id FROM known) THEN 'unknown_place'
              WHEN p.place_id NOT IN (SELECT place_id FROM loc) THEN 'no_locality'
              WHEN p.date_taken IS NULL OR length(p.date_taken) < 4 THEN 'bad_date'
         END AS reason
  FROM photos p
)
SELECT photo_id, place_id, date_taken, reason FROM r WHERE reason IS NOT NULL
