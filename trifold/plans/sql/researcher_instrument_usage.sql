-- Per researcher and instrument: distinct samples and valid measurements credited to them.
WITH res AS (
  SELECT sample_id, instrument, unnest(pieces) AS researcher
  FROM (
    SELECT sample_id, instrument,
           list_transform(
             CASE WHEN regexp_replace(researchers, ';+$', '') = '' THEN []::VARCHAR[]
                  ELSE string_split(regexp_replace(researchers, ';+$', ''), ';') END,
             lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS pieces
    FROM experiments WHERE researchers IS NOT NULL
  ) s
),
valid AS (
  SELECT sample_id, count(*) AS m FROM measurements
  WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000
    AND marker_8 IS NOT NULL AND marker_4 IS NOT NULL AND marker_3 IS NOT NULL
  GROUP BY sample_id
)
SELECT r.researcher, r.instrument, count(DISTINCT r.sample_id)::BIGINT AS samples,
       coalesce(sum(v.m), 0)::BIGINT AS measurements
FROM res r LEFT JOIN valid v ON r.sample_id = v.sample_id
GROUP BY r.researcher, r.instrument
