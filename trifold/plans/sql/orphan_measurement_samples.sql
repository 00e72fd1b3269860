-- Measurement sample ids with no metadata record.
WITH k AS (SELECT DISTINCT sample_id FROM experiments WHERE sample_id IS NOT NULL)
SELECT sample_id, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000)::BIGINT AS gated
FROM measurements WHERE sample_id NOT IN (SELECT sample_id FROM k) GROUP BY sample_id
