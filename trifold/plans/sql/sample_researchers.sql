-- One row per researcher named on a sample.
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
)
SELECT sample_id, pos::INTEGER AS pos, researcher FROM res
