-- The nearest placed photo of the same uploader for every photo without a locality.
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
d AS (
  SELECT DISTINCT photo_id, owner_id, place_id,
         epoch(CASE WHEN regexp_matches(date_taken, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
               THEN try_strptime(date_taken, '%Y-%m-%d %H:%M:%S') END)::BIGINT AS taken
  FROM photos
),
s AS (SELECT d.*, l.locality FROM d LEFT JOIN loc l USING (place_id) WHERE taken IS NOT NULL)
SELECT u.photo_id, p.locality, p.photo_id AS source_photo_id, abs(u.taken - p.taken)::BIGINT AS gap_seconds
FROM s u JOIN s p ON u.owner_id = p.owner_id AND abs(u.taken - p.taken) <= 86400
WHERE u.locality IS NULL AND p.locality IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY u.photo_id ORDER BY abs(u.taken - p.taken), p.taken, p.photo_id) = 1
