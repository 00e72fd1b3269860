-- Cleaned tag occurrences per locality, locality words dropped.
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
), tok AS (
  SELECT photo_id, place_id, pos::INTEGER AS pos, tag
  FROM (
    SELECT photo_id, place_id,
           unnest(list_filter(regexp_split_to_array(lower(replace(' ' || coalesce(tags, '') || ' ',
                  ' ' || substring(date_taken, 1, 4) || ' ', ' ')), '[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda x: x <> '')) AS tag,
           generate_subscripts(list_filter(regexp_split_to_array(lower(replace(' ' || coalesce(tags, '') || ' ',
                  ' ' || substring(date_taken, 1, 4) || ' ', ' ')), '[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda x: x <> ''), 1) AS pos
    FROM photos
    WHERE length(date_taken) >= 4
  ) s
)
SELECT l.locality, t.tag, count(*)::BIGINT AS n
FROM tok t JOIN loc l ON t.place_id = l.place_id
WHERE instr(regexp_replace(lower(l.locality), '[^a-z0-9]', '', 'g'), t.tag) = 0
GROUP BY l.locality, t.tag
