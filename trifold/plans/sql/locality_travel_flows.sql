-- Successive photos of one uploader in two localities, at most a day apart.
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
s AS (
  SELECT owner_id, locality, taken,
         lag(locality) OVER w AS before, lag(taken) OVER w AS taken_before
  FROM d JOIN loc USING (place_id) WHERE taken IS NOT NULL
  WINDOW w AS (PARTITION BY owner_id ORDER BY taken, photo_id)
)
SELECT before AS from_locality, locality AS to_locality, count(*)::BIGINT AS moves, count(DISTINCT owner_id)::BIGINT AS owners
FROM s WHERE before <> locality AND taken - taken_before <= 86400
GROUP BY 1, 2
