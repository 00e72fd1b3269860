-- Per locality, dated photo records, late uploads and early uploads.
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
  SELECT p.place_id, p.uploaded_at,
         CASE WHEN regexp_matches(p.date_taken, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
              THEN try_strptime(p.date_taken, '%Y-%m-%d %H:%M:%S') END AS taken
  FROM photos p
)
SELECT l.locality, count(*)::BIGINT AS dated,
       count(*) FILTER (WHERE epoch(d.uploaded_at) - epoch(d.taken) > 2592000)::BIGINT AS late,
       count(*) FILTER (WHERE d.uploaded_at < d.taken)::BIGINT AS early
FROM d JOIN loc l ON d.place_id = l.place_id
WHERE d.taken IS NOT NULL
GROUP BY l.locality
