-- For each uploader, the five unvisited localities most similar to a visited one.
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
visits AS (SELECT DISTINCT owner_id, locality FROM photos JOIN loc USING (place_id)),
n AS (SELECT locality, count(*) AS n FROM visits GROUP BY locality),
pairs AS (
  SELECT a.locality AS a, b.locality AS b, count(*) AS n
  FROM visits a JOIN visits b ON a.owner_id = b.owner_id AND a.locality <> b.locality
  GROUP BY a.locality, b.locality
),
similar_to AS (
  SELECT a, b, pairs.n::DOUBLE / (x.n + y.n - pairs.n) AS similarity
  FROM pairs JOIN n x ON x.locality = a JOIN n y ON y.locality = b
),
candidates AS (
  SELECT v.owner_id, s.b AS locality, s.similarity AS score, v.locality AS because,
         row_number() OVER (PARTITION BY v.owner_id, s.b ORDER BY s.similarity DESC, v.locality) AS choice
  FROM visits v JOIN similar_to s ON s.a = v.locality
  WHERE NOT EXISTS (SELECT 1 FROM visits w WHERE w.owner_id = v.owner_id AND w.locality = s.b)
)
SELECT owner_id, rank, locality, score, because
FROM (
  SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY score DESC, locality)::INTEGER AS rank
  FROM candidates WHERE choice = 1
) r
WHERE rank <= 5
