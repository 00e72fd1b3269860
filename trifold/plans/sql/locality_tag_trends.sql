-- The ten commonest cleaned tags of every locality in each four-digit year taken.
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
tok AS (
  SELECT photo_id, place_id, substring(date_taken, 1, 4) AS year,
         unnest(list_filter(regexp_split_to_array(lower(replace(' ' || coalesce(tags, '') || ' ',
                ' ' || substring(date_taken, 1, 4) || ' ', ' ')), '[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda x: x <> '')) AS tag
  FROM photos
  WHERE regexp_matches(date_taken, '^[0-9]{4}')
),
c AS (
  SELECT l.locality, t.year, t.tag, count(*)::BIGINT AS n
  FROM tok t JOIN loc l ON t.place_id = l.place_id
  WHERE instr(regexp_replace(lower(l.locality), '[^a-z0-9]', '', 'g'), t.tag) = 0
  GROUP BY l.locality, t.year, t.tag
),
r AS (
  SELECT locality, year, row_number() OVER (PARTITION BY locality, year ORDER BY n DESC, tag)::INTEGER AS rank, tag, n FROM c
)
SELECT locality, year, rank, tag, n FROM r WHERE rank <= 10
