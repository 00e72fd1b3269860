-- Points surviving the trim of each cluster's farthest tenth by stored size.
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
spts AS (SELECT sample_id, x0, x1, x2 FROM surv)
SELECT sample_id, [x0, x1, x2] AS features, cid AS cluster_id, distance FROM surv
