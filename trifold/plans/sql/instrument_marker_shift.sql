-- Greatest difference between an instrument's and all others' distribution of each marker, tried at every value.
WITH i AS (SELECT sample_id, min(instrument) AS instrument FROM experiments GROUP BY sample_id),
v AS (
  SELECT instrument, replace(name, 'marker_', '')::INTEGER AS marker, x
  FROM (
    UNPIVOT (
      SELECT instrument, marker_0, marker_1, marker_2, marker_3, marker_4, marker_5, marker_6, marker_7, marker_8, marker_9, marker_10, marker_11, marker_12, marker_13
      FROM measurements JOIN i USING (sample_id)
      WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000
    ) ON COLUMNS('marker_.*') INTO NAME name VALUE x
  ) u
  WHERE isfinite(x)
),
counted AS (SELECT instrument, marker, x, count(*) AS n FROM v GROUP BY instrument, marker, x),
tried AS (
  SELECT k.instrument, p.marker, p.x, p.n AS every, coalesce(c.n, 0) AS own
  FROM (SELECT marker, x, sum(n) AS n FROM counted GROUP BY marker, x) p
  JOIN (SELECT DISTINCT instrument, marker FROM counted) k ON k.marker = p.marker
  LEFT JOIN counted c ON c.instrument = k.instrument AND c.marker = p.marker AND c.x = p.x
),
sums AS (
  SELECT instrument, marker, sum(own) OVER upto AS own, sum(every - own) OVER upto AS others,
         sum(own) OVER whole AS n, sum(every - own) OVER whole AS n_others
  FROM tried
  WINDOW whole AS (PARTITION BY instrument, marker), upto AS (PARTITION BY instrument, marker ORDER BY x)
)
SELECT instrument, marker, n::BIGINT AS n, n_others::BIGINT AS n_others,
       max(abs(own::DOUBLE / n - others::DOUBLE / n_others)) AS shift
FROM sums WHERE n_others > 0
GROUP BY instrument, marker, n, n_others
