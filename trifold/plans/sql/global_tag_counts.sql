-- Every cleaned tag over all photo records.
WITH tok AS (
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
SELECT tag, count(*)::BIGINT AS n, count(DISTINCT photo_id)::BIGINT AS photos FROM tok GROUP BY tag
