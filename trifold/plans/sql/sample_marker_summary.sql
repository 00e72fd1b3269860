-- Per sample, gated events, finite marker means and non-finite counts.
WITH g AS (SELECT * FROM measurements WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000)
SELECT sample_id, count(*)::BIGINT AS events,
       [avg(marker_0) FILTER (WHERE marker_0 IS NOT NULL AND isfinite(marker_0)), avg(marker_1) FILTER (WHERE marker_1 IS NOT NULL AND isfinite(marker_1)), avg(marker_2) FILTER (WHERE marker_2 IS NOT NULL AND isfinite(marker_2)), avg(marker_3) FILTER (WHERE marker_3 IS NOT NULL AND isfinite(marker_3)), avg(marker_4) FILTER (WHERE marker_4 IS NOT NULL AND isfinite(marker_4)), avg(marker_5) FILTER (WHERE marker_5 IS NOT NULL AND isfinite(marker_5)), avg(marker_6) FILTER (WHERE marker_6 IS NOT NULL AND isfinite(marker_6)), avg(marker_7) FILTER (WHERE marker_7 IS NOT NULL AND isfinite(marker_7)), avg(marker_8) FILTER (WHERE marker_8 IS NOT NULL AND isfinite(marker_8)), avg(marker_9) FILTER (WHERE marker_9 IS NOT NULL AND isfinite(marker_9)), avg(marker_10) FILTER (WHERE marker_10 IS NOT NULL AND isfinite(marker_10)), avg(marker_11) FILTER (WHERE marker_11 IS NOT NULL AND isfinite(marker_11)), avg(marker_12) FILTER (WHERE marker_12 IS NOT NULL AND isfinite(marker_12)), avg(marker_13) FILTER (WHERE marker_13 IS NOT NULL AND isfinite(marker_13))] AS means,
       [count(*) FILTER (WHERE marker_0 IS NULL OR NOT isfinite(marker_0)), count(*) FILTER (WHERE marker_1 IS NULL OR NOT isfinite(marker_1)), count(*) FILTER (WHERE marker_2 IS NULL OR NOT isfinite(marker_2)), count(*) FILTER (WHERE marker_3 IS NULL OR NOT isfinite(marker_3)), count(*) FILTER (WHERE marker_4 IS NULL OR NOT isfinite(marker_4)), count(*) FILTER (WHERE marker_5 IS NULL OR NOT isfinite(marker_5)), count(*) FILTER (WHERE marker_6 IS NULL OR NOT isfinite(marker_6)), count(*) FILTER (WHERE marker_7 IS NULL OR NOT isfinite(marker_7)), count(*) FILTER (WHERE marker_8 IS NULL OR NOT isfinite(marker_8)), count(*) FILTER (WHERE marker_9 IS NULL OR NOT isfinite(marker_9)), count(*) FILTER (WHERE marker_10 IS NULL OR NOT isfinite(marker_10)), count(*) FILTER (WHERE marker_11 IS NULL OR NOT isfinite(marker_11)), count(*) FILTER (WHERE marker_12 IS NULL OR NOT isfinite(marker_12)), count(*) FILTER (WHERE marker_13 IS NULL OR NOT isfinite(marker_13))]::BIGINT[] AS missing
FROM g GROUP BY sample_id
