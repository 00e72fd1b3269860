-- Gated records with their first 14 markers as features.
WITH g AS (SELECT * FROM measurements WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000)
SELECT sample_id, fsc_a, ssc_a, [marker_0, marker_1, marker_2, marker_3, marker_4, marker_5, marker_6, marker_7, marker_8, marker_9, marker_10, marker_11, marker_12, marker_13] AS features FROM g WHERE marker_0 IS NOT NULL AND marker_1 IS NOT NULL AND marker_2 IS NOT NULL AND marker_3 IS NOT NULL AND marker_4 IS NOT NULL AND marker_5 IS NOT NULL AND marker_6 IS NOT NULL AND marker_7 IS NOT NULL AND marker_8 IS NOT NULL AND marker_9 IS NOT NULL AND marker_10 IS NOT NULL AND marker_11 IS NOT NULL AND marker_12 IS NOT NULL AND marker_13 IS NOT NULL
