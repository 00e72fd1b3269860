-- Per researcher: researcher rows, distinct samples and distinct experiments.
WITH res AS (
  SELECT sample_id, experiment, unnest(pieces) AS researcher
  FROM (
    SELECT sample_id, experiment,
           list_transform(
             CASE WHEN regexp_replace(researchers, ';+$', '') = '' THEN []::VARCHAR[]
                  ELSE string_split(regexp_replace(researchers, ';+$', ''), ';') END,
             lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS pieces
    FROM experiments WHERE researchers IS NOT NULL
  ) s
)
SELECT researcher, count(*)::BIGINT AS records, count(DISTINCT sample_id)::BIGINT AS samples,
       count(DISTINCT experiment)::BIGINT AS experiments
FROM res
GROUP BY researcher
