-- The ten tags that share most photos with each tag, relative to the photos with either.
WITH tok AS (
  SELECT DISTINCT photo_id,
         unnest(regexp_split_to_array(lower(replace(' ' || coalesce(tags, '') || ' ',
                ' ' || substring(date_taken, 1, 4) || ' ', ' ')), '[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS tag
  FROM photos
  WHERE length(date_taken) >= 4
),
n AS (SELECT tag, count(*) AS n FROM tok WHERE tag <> '' GROUP BY tag HAVING count(*) >= 5),
pairs AS (
  SELECT a.tag, b.tag AS related, count(*)::BIGINT AS photos
  FROM tok a JOIN tok b ON a.photo_id = b.photo_id AND a.tag <> b.tag
  WHERE a.tag IN (SELECT tag FROM n) AND b.tag IN (SELECT tag FROM n)
  GROUP BY a.tag, b.tag
),
rated AS (
  SELECT pairs.*, photos::DOUBLE / (x.n + y.n - photos) AS strength
  FROM pairs JOIN n x ON x.tag = pairs.tag JOIN n y ON y.tag = related
)
SELECT tag, rank, related, photos, strength
FROM (SELECT *, row_number() OVER (PARTITION BY tag ORDER BY strength DESC, related)::INTEGER AS rank FROM rated) r
WHERE rank <= 10
