-- Ten Lloyd rounds from the stored centres, then sizes against the final centres.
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
kaf AS (
  SELECT p.*, (SELECT c.cluster_id FROM kc10 c ORDER BY sqrt((p.x0 - c.x0) * (p.x0 - c.x0) + (p.x1 - c.x1) * (p.x1 - c.x1) + (p.x2 - c.x2) * (p.x2 - c.x2)), c.cluster_id LIMIT 1) AS cid
  FROM pts p
),
kres AS (
  SELECT f.cid AS cluster_id, count(*)::BIGINT AS n, [c.x0, c.x1, c.x2] AS center
  FROM kaf f JOIN kc10 c ON c.cluster_id = f.cid
  GROUP BY f.cid, c.x0, c.x1, c.x2
)
SELECT cluster_id, n, center FROM kres
