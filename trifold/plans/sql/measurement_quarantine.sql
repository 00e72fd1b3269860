-- Measurement records the cytometry jobs cannot use, with the first reason.
WITH r AS (
  SELECT sample_id, fsc_a, ssc_a,
         CASE WHEN fsc_a IS NULL OR ssc_a IS NULL OR fsc_a NOT BETWEEN 1 AND 150000 OR ssc_a NOT BETWEEN 1 AND 150000 THEN 'bad_scatter'
              WHEN marker_8 IS NULL OR marker_4 IS NULL OR marker_3 IS NULL THEN 'missing_marker'
              WHEN NOT (isfinite(marker_8) AND isfinite(marker_4) AND isfinite(marker_3)) THEN 'non_finite'
         END AS reason
  FROM measurements
)
SELECT sample_id, fsc_a, ssc_a, reason FROM r WHERE reason IS NOT NULL
