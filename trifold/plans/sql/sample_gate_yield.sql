-- Per sample: events, gated events, events usable for clustering, and the instrument.
WITH m AS (
  SELECT sample_id,
         count(*)::BIGINT AS events,
         count(*) FILTER (WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000)::BIGINT AS gated,
         count(*) FILTER (WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000
                          AND marker_8 IS NOT NULL AND marker_4 IS NOT NULL AND marker_3 IS NOT NULL
                          AND isfinite(marker_8) AND isfinite(marker_4) AND isfinite(marker_3))::BIGINT AS usable
  FROM measurements GROUP BY sample_id
),
i AS (SELECT sample_id, min(instrument) AS instrument FROM experiments GROUP BY sample_id)
SELECT m.sample_id, i.instrument, m.events, m.gated, m.usable, m.usable::DOUBLE / m.events::DOUBLE AS usable_share
FROM m LEFT JOIN i ON m.sample_id = i.sample_id
