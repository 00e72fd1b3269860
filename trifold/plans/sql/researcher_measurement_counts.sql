-- Valid measurements per researcher.
WITH res AS (
  SELECT sample_id, unnest(pieces) AS researcher, generate_subscripts(pieces, 1) AS pos
  FROM (
    SELECT sample_id,
           list_transform(
             CASE WHEN regexp_replace(researchers, ';+$', '') = '' THEN []::VARCHAR[]
                  ELSE string_split(regexp_replace(researchers, ';+$', ''), ';') END,
             lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS pieces
    FROM experiments WHERE researchers IS NOT NULL
  ) s
),
valid AS (
  SELECT sample_id FROM measurements
  WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000
    AND marker_8 IS NOT NULL AND marker_4 IS NOT NULL AND marker_3 IS NOT NULL
)
SELECT r.researcher, count(*)::BIGINT AS n FROM res r JOIN valid v ON r.sample_id = v.sample_id GROUP BY r.researcher
