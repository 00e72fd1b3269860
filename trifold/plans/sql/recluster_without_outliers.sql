-- Trim each cluster's farthest tenth by stored size, then ten rounds from the same centres.
WITH pts AS (
  SELECT sample_id, marker_8 AS x0, marker_4 AS x1, marker_3 AS x2
  FROM measurements
  WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000
    AND marker_8 IS NOT NULL AND marker_4 IS NOT NULL AND marker_3 IS NOT NULL
    AND isfinite(marker_8) AND isfinite(marker_4) AND isfinite(marker_3)
),
c0 AS (SELECT cluster_id, n, ly6c AS x0, cd11b AS x1, sca1 AS x2 FROM centroids),
t0 AS (
  SELECT p.*, (SELECT c.cluster_id FROM c0 c ORDER BY sqrt((p.x0 - c.x0) * (p.x0 - c.x0) + (p.x1 - c.x1) * (p.x1 - c.x1) + (p.x2 - c.x2) * (p.x2 - c.x2)), c.cluster_id LIMIT 1) AS cid
  FROM pts p
),
t1 AS (
  SELECT t0.*, sqrt((t0.x0 - c.x0) * (t0.x0 - c.x0) + (t0.x1 - c.x1) * (t0.x1 - c.x1) + (t0.x2 - c.x2) * (t0.x2 - c.x2)) AS distance, c.n AS stored_n,
         row_number() OVER (PARTITION BY t0.cid ORDER BY sqrt((t0.x0 - c.x0) * (t0.x0 - c.x0) + (t0.x1 - c.x1) * (t0.x1 - c.x1) + (t0.x2 - c.x2) * (t0.x2 - c.x2)) DESC, [t0.x0, t0.x1, t0.x2], t0.sample_id) AS rk
  FROM t0 JOIN c0 c ON c.cluster_id = t0.cid
),
surv AS (SELECT sample_id, x0, x1, x2, cid, distance FROM t1 WHERE rk > floor(stored_n * 0.1)),
spts AS (SELECT sample_id, x0, x1, x2 FROM surv),
sa1 AS (
  SELECT p.*, (SELECT c.cluster_id FROM c0 c ORDER BY sqrt((p.x0 - c.x0) * (p.x0 - c.x0) + (p.x1 - c.x1) * (p.x1 - c.x1) + (p.x2 - c.x2) * (p.x2 - c.x2)), c.cluster_id LIMIT 1) AS cid
  FROM spts p
),
sc1 AS (SELECT cid AS cluster_id, count(*) AS n, avg(x0) AS x0, avg(x1) AS x1, avg(x2) AS x2 FROM sa1 GROUP BY cid),
sa2 AS (
  SELECT p.*, (SELECT c.cluster_id FROM sc1 c ORDER BY sqrt((p.x0 - c.x0) * (p.x0 - c.x0) + (p.x1 - c.x1) * (p.x1 - c.x1) + (p.x2 - c.x2) * (p.x2 - c.x2)), c.cluster_id LIMIT 1) AS cid
  FROM spts p
),
sc2 AS (SELECT cid AS cluster_id, count(*) AS n, avg(x0) AS x0, avg(x1) AS x1, avg(x2) AS x2 FROM sa2 GROUP BY cid),
sa3 AS (
  SELECT p.*, (SELECT c.cluster_id FROM sc2 c ORDER BY sqrt((p.x0 - c.x0) * (p.x0 - c.x0) + (p.x1 - c.x1) * (p.x1 - c.x1) + (p.x2 - c.x2) * (p.x2 - c.x2)), c.cluster_id LIMIT 1) AS cid
  FROM spts p
),
sc3 AS (SELECT cid AS cluster_id, count(*) AS n, avg(x0) AS x0, avg(x1) AS x1, avg(x2) AS x2 FROM sa3 GROUP BY cid),
sa4 AS (
  SELECT p.*, (SELECT c.cluster_id FROM sc3 c ORDER BY sqrt((p.x0 - c.x0) * (p.x0 - c.x0) + (p.x1 - c.x1) * (p.x1 - c.x1) + (p.x2 - c.x2) * (p.x2 - c.x2)), c.cluster_id LIMIT 1) AS cid
  FROM spts p
),
sc4 AS (SELECT cid AS cluster_id, count(*) AS n, avg(x0) AS x0, avg(x1) AS x1, avg(x2) AS x2 FROM sa4 GROUP BY cid),
sa5 AS (
  SELECT p.*, (SELECT c.cluster_id FROM sc4 c ORDER BY sqrt((p.x0 - c.x0) * (p.x0 - c.x0) + (p.x1 - c.x1) * (p.x1 - c.x1) + (p.x2 - c.x2) * (p.x2 - c.x2)), c.cluster_id LIMIT 1) AS cid
  FROM spts p
),
sc5 AS (SELECT cid AS cluster_id, count(*) AS n, avg(x0) AS x0, avg(x1) AS x1, avg(x2) AS x2 FROM sa5 GROUP BY cid),
sa6 AS (
  SELECT p.*, (SELECT c.cluster_id FROM sc5 c ORDER BY sqrt((p.x0 - c.x0) * (p.x0 - c.x0) + (p.x1 - c.x1) * (p.x1 - c.x1) + (p.x2 - c.x2) * (p.x2 - c.x2)), c.cluster_id LIMIT 1) AS cid
  FROM spts p
),
sc6 AS (SELECT cid AS cluster_id, count(*) AS n, avg(x0) AS x0, avg(x1) AS x1, avg(x2) AS x2 FROM sa6 GROUP BY cid),
sa7 AS (
  SELECT p.*, (SELECT c.cluster_id FROM sc6 c ORDER BY sqrt((p.x0 - c.x0) * (p.x0 - c.x0) + (p.x1 - c.x1) * (p.x1 - c.x1) + (p.x2 - c.x2) * (p.x2 - c.x2)), c.cluster_id LIMIT 1) AS cid
  FROM spts p
),
sc7 AS (SELECT cid AS cluster_id, count(*) AS n, avg(x0) AS x0, avg(x1) AS x1, avg(x2) AS x2 FROM sa7 GROUP BY cid),
sa8 AS (
  SELECT p.*, (SELECT c.cluster_id FROM sc7 c ORDER BY sqrt((p.x0 - c.x0) * (p.x0 - c.x0) + (p.x1 - c.x1) * (p.x1 - c.x1) + (p.x2 - c.x2) * (p.x2 - c.x2)), c.cluster_id LIMIT 1) AS cid
  FROM spts p
),
sc8 AS (SELECT cid AS cluster_id, count(*) AS n, avg(x0) AS x0, avg(x1) AS x1, avg(x2) AS x2 FROM sa8 GROUP BY cid),
sa9 AS (
  SELECT p.*, (SELECT c.cluster_id FROM sc8 c ORDER BY sqrt((p.x0 - c.x0) * (p.x0 - c.x0) + (p.x1 - c.x1) * (p.x1 - c.x1) + (p.x2 - c.x2) * (p.x2 - c.x2)), c.cluster_id LIMIT 1) AS cid
  FROM spts p
),
sc9 AS (SELECT cid AS cluster_id, count(*) AS n, avg(x0) AS x0, avg(x1) AS x1, avg(x2) AS x2 FROM sa9 GROUP BY cid),
sa10 AS (
  SELECT p.*, (SELECT c.cluster_id FROM sc9 c ORDER BY sqrt((p.x0 - c.x0) * (p.x0 - c.x0) + (p.x1 - c.x1) * (p.x1 - c.x1) + (p.x2 - c.x2) * (p.x2 - c.x2)), c.cluster_id LIMIT 1) AS cid
  FROM spts p
),
sc10 AS (SELECT cid AS cluster_id, count(*) AS n, avg(x0) AS x0, avg(x1) AS x1, avg(x2) AS x2 FROM sa10 GROUP BY cid),
saf AS (
  SELECT p.*, (SELECT c.cluster_id FROM sc10 c ORDER BY sqrt((p.x0 - c.x0) * (p.x0 - c.x0) + (p.x1 - c.x1) * (p.x1 - c.x1) + (p.x2 - c.x2) * (p.x2 - c.x2)), c.cluster_id LIMIT 1) AS cid
  FROM spts p
),
sres AS (
  SELECT f.cid AS cluster_id, count(*)::BIGINT AS n, [c.x0, c.x1, c.x2] AS center
  FROM saf f JOIN sc10 c ON c.cluster_id = f.cid
  GROUP BY f.cid, c.x0, c.x1, c.x2
)
SELECT cluster_id, n, center FROM sres
