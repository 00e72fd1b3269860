-- Centres in force and k-means cost for every round.
WITH pts AS (
  SELECT sample_id, marker_8 AS x0, marker_4 AS x1, marker_3 AS x2
  FROM measurements
  WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000
    AND marker_8 IS NOT NULL AND marker_4 IS NOT NULL AND marker_3 IS NOT NULL
    AND isfinite(marker_8) AND isfinite(marker_4) AND isfinite(marker_3)
),
c0 AS (SELECT cluster_id, n, ly6c AS x0, cd11b AS x1, sca1 AS x2 FROM centroids),
ka1 AS (
  SELECT p.*, (SELECT c.cluster_id FROM c0 c ORDER BY sqrt((p.x0 - c.x0) * (p.x0 - c.x0) + (p.x1 - c.x1) * (p.x1 - c.x1) + (p.x2 - c.x2) * (p.x2 - c.x2)), c.cluster_id LIMIT 1) AS cid
  FROM pts p
),
kc1 AS (SELECT cid AS cluster_id, count(*) AS n, avg(x0) AS x0, avg(x1) AS x1, avg(x2) AS x2 FROM ka1 GROUP BY cid),
ka2 AS (
  SELECT p.*, (SELECT c.cluster_id FROM kc1 c ORDER BY sqrt((p.x0 - c.x0) * (p.x0 - c.x0) + (p.x1 - c.x1) * (p.x1 - c.x1) + (p.x2 - c.x2) * (p.x2 - c.x2)), c.cluster_id LIMIT 1) AS cid
  FROM pts p
),
kc2 AS (SELECT cid AS cluster_id, count(*) AS n, avg(x0) AS x0, avg(x1) AS x1, avg(x2) AS x2 FROM ka2 GROUP BY cid),
ka3 AS (
  SELECT p.*, (SELECT c.cluster_id FROM kc2 c ORDER BY sqrt((p.x0 - c.x0) * (p.x0 - c.x0) + (p.x1 - c.x1) * (p.x1 - c.x1) + (p.x2 - c.x2) * (p.x2 - c.x2)), c.cluster_id LIMIT 1) AS cid
  FROM pts p
),
kc3 AS (SELECT cid AS cluster_id, count(*) AS n, avg(x0) AS x0, avg(x1) AS x1, avg(x2) AS x2 FROM ka3 GROUP BY cid),
ka4 AS (
  SELECT p.*, (SELECT c.cluster_id FROM kc3 c ORDER BY sqrt((p.x0 - c.x0) * (p.x0 - c.x0) + (p.x1 - c.x1) * (p.x1 - c.x1) + (p.x2 - c.x2) * (p.x2 - c.x2)), c.cluster_id LIMIT 1) AS cid
  FROM pts p
),
kc4 AS (SELECT cid AS cluster_id, count(*) AS n, avg(x0) AS x0, avg(x1) AS x1, avg(x2) AS x2 FROM ka4 GROUP BY cid),
ka5 AS (
  SELECT p.*, (SELECT c.cluster_id FROM kc4 c ORDER BY sqrt((p.x0 - c.x0) * (p.x0 - c.x0) + (p.x1 - c.x1) * (p.x1 - c.x1) + (p.x2 - c.x2) * (p.x2 - c.x2)), c.cluster_id LIMIT 1) AS cid
  FROM pts p
),
kc5 AS (SELECT cid AS cluster_id, count(*) AS n, avg(x0) AS x0, avg(x1) AS x1, avg(x2) AS x2 FROM ka5 GROUP BY cid),
ka6 AS (
  SELECT p.*, (SELECT c.cluster_id FROM kc5 c ORDER BY sqrt((p.x0 - c.x0) * (p.x0 - c.x0) + (p.x1 - c.x1) * (p.x1 - c.x1) + (p.x2 - c.x2) * (p.x2 - c.x2)), c.cluster_id LIMIT 1) AS cid
  FROM pts p
),
kc6 AS (SELECT cid AS cluster_id, count(*) AS n, avg(x0) AS x0, avg(x1) AS x1, avg(x2) AS x2 FROM ka6 GROUP BY cid),
ka7 AS (
  SELECT p.*, (SELECT c.cluster_id FROM kc6 c ORDER BY sqrt((p.x0 - c.x0) * (p.x0 - c.x0) + (p.x1 - c.x1) * (p.x1 - c.x1) + (p.x2 - c.x2) * (p.x2 - c.x2)), c.cluster_id LIMIT 1) AS cid
  FROM pts p
),
kc7 AS (SELECT cid AS cluster_id, count(*) AS n, avg(x0) AS x0, avg(x1) AS x1, avg(x2) AS x2 FROM ka7 GROUP BY cid),
ka8 AS (
  SELECT p.*, (SELECT c.cluster_id FROM kc7 c ORDER BY sqrt((p.x0 - c.x0) * (p.x0 - c.x0) + (p.x1 - c.x1) * (p.x1 - c.x1) + (p.x2 - c.x2) * (p.x2 - c.x2)), c.cluster_id LIMIT 1) AS cid
  FROM pts p
),
kc8 AS (SELECT cid AS cluster_id, count(*) AS n, avg(x0) AS x0, avg(x1) AS x1, avg(x2) AS x2 FROM ka8 GROUP BY cid),
ka9 AS (
  SELECT p.*, (SELECT c.cluster_id FROM kc8 c ORDER BY sqrt((p.x0 - c.x0) * (p.x0 - c.x0) + (p.x1 - c.x1) * (p.x1 - c.x1) + (p.x2 - c.x2) * (p.x2 - c.x2)), c.cluster_id LIMIT 1) AS cid
  FROM pts p
),
kc9 AS (SELECT cid AS cluster_id, count(*) AS n, avg(x0) AS x0, avg(x1) AS x1, avg(x2) AS x2 FROM ka9 GROUP BY cid),
ka10 AS (
  SELECT p.*, (SELECT c.cluster_id FROM kc9 c ORDER BY sqrt((p.x0 - c.x0) * (p.x0 - c.x0) + (p.x1 - c.x1) * (p.x1 - c.x1) + (p.x2 - c.x2) * (p.x2 - c.x2)), c.cluster_id LIMIT 1) AS cid
  FROM pts p
),
kc10 AS (SELECT cid AS cluster_id, count(*) AS n, avg(x0) AS x0, avg(x1) AS x1, avg(x2) AS x2 FROM ka10 GROUP BY cid),
cost0 AS (
  SELECT 0 AS round, (SELECT count(*) FROM c0)::INTEGER AS k,
         sum((SELECT min(((p.x0 - c.x0) * (p.x0 - c.x0) + (p.x1 - c.x1) * (p.x1 - c.x1) + (p.x2 - c.x2) * (p.x2 - c.x2))) FROM c0 c)) AS cost
  FROM pts p
),
cost1 AS (
  SELECT 1 AS round, (SELECT count(*) FROM kc1)::INTEGER AS k,
         sum((SELECT min(((p.x0 - c.x0) * (p.x0 - c.x0) + (p.x1 - c.x1) * (p.x1 - c.x1) + (p.x2 - c.x2) * (p.x2 - c.x2))) FROM kc1 c)) AS cost
  FROM pts p
),
cost2 AS (
  SELECT 2 AS round, (SELECT count(*) FROM kc2)::INTEGER AS k,
         sum((SELECT min(((p.x0 - c.x0) * (p.x0 - c.x0) + (p.x1 - c.x1) * (p.x1 - c.x1) + (p.x2 - c.x2) * (p.x2 - c.x2))) FROM kc2 c)) AS cost
  FROM pts p
),
cost3 AS (
  SELECT 3 AS round, (SELECT count(*) FROM kc3)::INTEGER AS k,
         sum((SELECT min(((p.x0 - c.x0) * (p.x0 - c.x0) + (p.x1 - c.x1) * (p.x1 - c.x1) + (p.x2 - c.x2) * (p.x2 - c.x2))) FROM kc3 c)) AS cost
  FROM pts p
),
cost4 AS (
  SELECT 4 AS round, (SELECT count(*) FROM kc4)::INTEGER AS k,
         sum((SELECT min(((p.x0 - c.x0) * (p.x0 - c.x0) + (p.x1 - c.x1) * (p.x1 - c.x1) + (p.x2 - c.x2) * (p.x2 - c.x2))) FROM kc4 c)) AS cost
  FROM pts p
),
cost5 AS (
  SELECT 5 AS round, (SELECT count(*) FROM kc5)::INTEGER AS k,
         sum((SELECT min(((p.x0 - c.x0) * (p.x0 - c.x0) + (p.x1 - c.x1) * (p.x1 - c.x1) + (p.x2 - c.x2) * (p.x2 - c.x2))) FROM kc5 c)) AS cost
  FROM pts p
),
cost6 AS (
  SELECT 6 AS round, (SELECT count(*) FROM kc6)::INTEGER AS k,
         sum((SELECT min(((p.x0 - c.x0) * (p.x0 - c.x0) + (p.x1 - c.x1) * (p.x1 - c.x1) + (p.x2 - c.x2) * (p.x2 - c.x2))) FROM kc6 c)) AS cost
  FROM pts p
),
cost7 AS (
  SELECT 7 AS round, (SELECT count(*) FROM kc7)::INTEGER AS k,
         sum((SELECT min(((p.x0 - c.x0) * (p.x0 - c.x0) + (p.x1 - c.x1) * (p.x1 - c.x1) + (p.x2 - c.x2) * (p.x2 - c.x2))) FROM kc7 c)) AS cost
  FROM pts p
),
cost8 AS (
  SELECT 8 AS round, (SELECT count(*) FROM kc8)::INTEGER AS k,
         sum((SELECT min(((p.x0 - c.x0) * (p.x0 - c.x0) + (p.x1 - c.x1) * (p.x1 - c.x1) + (p.x2 - c.x2) * (p.x2 - c.x2))) FROM kc8 c)) AS cost
  FROM pts p
),
cost9 AS (
  SELECT 9 AS round, (SELECT count(*) FROM kc9)::INTEGER AS k,
         sum((SELECT min(((p.x0 - c.x0) * (p.x0 - c.x0) + (p.x1 - c.x1) * (p.x1 - c.x1) + (p.x2 - c.x2) * (p.x2 - c.x2))) FROM kc9 c)) AS cost
  FROM pts p
),
cost10 AS (
  SELECT 10 AS round, (SELECT count(*) FROM kc10)::INTEGER AS k,
         sum((SELECT min(((p.x0 - c.x0) * (p.x0 - c.x0) + (p.x1 - c.x1) * (p.x1 - c.x1) + (p.x2 - c.x2) * (p.x2 - c.x2))) FROM kc10 c)) AS cost
  FROM pts p
)
SELECT round, k, cost FROM cost0 UNION ALL SELECT round, k, cost FROM cost1 UNION ALL SELECT round, k, cost FROM cost2 UNION ALL SELECT round, k, cost FROM cost3 UNION ALL SELECT round, k, cost FROM cost4 UNION ALL SELECT round, k, cost FROM cost5 UNION ALL SELECT round, k, cost FROM cost6 UNION ALL SELECT round, k, cost FROM cost7 UNION ALL SELECT round, k, cost FROM cost8 UNION ALL SELECT round, k, cost FROM cost9 UNION ALL SELECT round, k, cost FROM cost10
