-- Live sizes of the stored centres, kept in place.
WITH pts AS (
  SELECT sample_id, marker_8 AS x0, marker_4 AS x1, marker_3 AS x2
  FROM measurements
  WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000
    AND marker_8 IS NOT NULL AND marker_4 IS NOT NULL AND marker_3 IS NOT NULL
    AND isfinite(marker_8) AND isfinite(marker_4) AND isfinite(marker_3)
),
c0 AS (SELECT cluster_id, n, ly6c AS x0, cd11b AS x1, sca1 AS x2 FROM centroids),
a AS (
  SELECT p.*, (SELECT c.cluster_id FROM c0 c ORDER BY sqrt((p.x0 - c.x0) * (p.x0 - c.x0) + (p.x1 - c.x1) * (p.x1 - c.x1) + (p.x2 - c.x2) * (p.x2 - c.x2)), c.cluster_id LIMIT 1) AS cid
  FROM pts p
)
SELECT a.cid AS cluster_id, count(*)::BIGINT AS n, c.n AS stored_n, [c.x0, c.x1, c.x2] AS center FROM a JOIN c0 c ON c.cluster_id = a.cid GROUP BY a.cid, c.n, c.x0, c.x1, c.x2
