"""k-means building blocks: nearest-centre assignment, mean updates, trimming.

Centres are few (k rows), so they travel inside the query plan as literals.
Assigning points is then a narrow projection over the point table — no
join, no shuffle — and each k-means round is one aggregation that returns k
rows to the driver. Lineage stays flat because every round starts from the
persisted points and new literal centres.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trifold.operators.joins import broadcast_bounded
from trifold.session import cut_lineage


@dataclass(frozen=True)
class Centre:
    cluster_id: str
    n: int
    center: tuple[float, ...]


CENTRES_SCHEMA = T.StructType(
    [
        T.StructField("cluster_id", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("center", T.ArrayType(T.DoubleType())),
    ]
)


def validate_centres(centres: list[Centre], dimensions: int | None = None) -> list[Centre]:
    """Reject an empty centre list, missing or non-finite coordinates, and ragged sizes."""
    if not centres:
        raise ValueError("no centres given")
    sizes = {len(c.center) for c in centres}
    if len(sizes) != 1 or (dimensions is not None and sizes != {dimensions}):
        raise ValueError(f"centres must all have {dimensions or 'the same number of'} coordinates")
    for c in centres:
        if c.cluster_id is None:
            raise ValueError("a centre has no id")
        if any(x is None or not math.isfinite(x) for x in c.center):
            raise ValueError(f"centre {c.cluster_id} has a missing or non-finite coordinate")
    ids = [c.cluster_id for c in centres]
    if len(set(ids)) != len(ids):
        raise ValueError("centre ids must be unique")
    return sorted(centres, key=lambda c: c.cluster_id)


def feature_length(points: DataFrame, default: int, features: str = "features") -> int:
    """Number of features of the points, read from one of them; ``default`` without points."""
    first = points.select(F.size(features)).first()
    return first[0] if first else default


def centres_from_rows(rows, coordinate_cols: list[str] | None = None) -> list[Centre]:
    """Centres from collected rows with ``cluster_id, n`` and either ``center`` or coordinate columns."""
    out = []
    for r in rows:
        d = r.asDict()
        center = d["center"] if coordinate_cols is None else [d[c] for c in coordinate_cols]
        if center is None:
            raise ValueError(f"centre {d['cluster_id']} has no coordinates")
        if d["n"] is None:
            raise ValueError(f"centre {d['cluster_id']} has no size")
        out.append(Centre(d["cluster_id"], int(d["n"]), tuple(None if x is None else float(x) for x in center)))
    return out


def centres_frame(spark: SparkSession, centres: list[Centre]) -> DataFrame:
    return spark.createDataFrame(
        [(c.cluster_id, c.n, list(c.center)) for c in centres], CENTRES_SCHEMA
    )


# Above this many centre coordinates the distance is evaluated with array
# functions instead of unrolled arithmetic, to keep generated code small.
_UNROLL_LIMIT = 512


def _double(x: float) -> str:
    return f"{float(x)!r}D"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def nearest_sql(features: str, centres: list[Centre]) -> str:
    """SQL for the nearest centre struct: ``distance, cluster_id, n, sq``.

    Ties in distance go to the smallest cluster id in string order, because
    structs compare field by field. With few centres the squared distances
    are unrolled into plain arithmetic over literal coordinates, which stays
    inside whole-stage code generation; with many, a literal array of
    centres is scanned with ``transform``. The expression is handed to Spark
    as one SQL string, so building it costs one call however many centres
    there are.
    """
    d = len(centres[0].center)
    f = f"`{features}`"
    if len(centres) * d <= _UNROLL_LIMIT:
        options = []
        for c in centres:
            terms = [f"({f}[{i}] - {_double(x)}) * ({f}[{i}] - {_double(x)})" for i, x in enumerate(c.center)]
            sq = " + ".join(terms)
            options.append(
                f"named_struct('distance', sqrt({sq}), 'cluster_id', {_text(c.cluster_id)}, "
                f"'n', CAST({int(c.n)} AS BIGINT), 'sq', {sq})"
            )
        return options[0] if len(options) == 1 else "least(" + ", ".join(options) + ")"
    items = ", ".join(
        f"named_struct('cluster_id', {_text(c.cluster_id)}, 'n', CAST({int(c.n)} AS BIGINT), "
        f"'center', array({', '.join(_double(x) for x in c.center)}))"
        for c in centres
    )
    sq = f"aggregate(zip_with({f}, c.center, (x, y) -> (x - y) * (x - y)), 0D, (acc, v) -> acc + v)"
    return (
        f"array_min(transform(array({items}), c -> named_struct('distance', sqrt({sq}), "
        f"'cluster_id', c.cluster_id, 'n', c.n, 'sq', {sq})))"
    )


def nearest(features: str, centres: list[Centre]) -> Column:
    """Column of the nearest centre struct (see :func:`nearest_sql`)."""
    return F.expr(nearest_sql(features, centres))


def assign(points: DataFrame, centres: list[Centre], features: str = "features") -> DataFrame:
    """Add ``cluster_id``, ``distance`` and ``stored_n`` (the centre's stored size)."""
    best = nearest(features, centres)
    return (
        points.withColumn("_best", best)
        .withColumn("cluster_id", F.col("_best.cluster_id"))
        .withColumn("distance", F.col("_best.distance"))
        .withColumn("stored_n", F.col("_best.n"))
        .drop("_best")
    )


def _mean_aggs(features: str, dimensions: int) -> list[Column]:
    return [F.avg(F.col(features)[i]).alias(f"_m{i}") for i in range(dimensions)]


def update(points: DataFrame, centres: list[Centre], features: str = "features") -> tuple[list[Centre], float]:
    """One Lloyd round: new centres (mean and size of each centre's points) and the cost.

    Centres that attract no point are not returned. The cost is the sum of
    squared distances to the centres given.
    """
    best = nearest(features, centres)
    assigned = points.select(F.col(features), best.alias("_b")).select(
        F.col(features), F.col("_b.cluster_id").alias("cluster_id"), F.col("_b.sq").alias("sq")
    )
    rows = cluster_means(assigned, features, len(centres[0].center), cost="sq").collect()
    new = [Centre(r["cluster_id"], int(r["n"]), tuple(float(x) for x in r["center"])) for r in rows]
    cost = float(sum(r["cost"] for r in rows))
    return sorted(new, key=lambda c: c.cluster_id), cost


def cluster_means(assigned: DataFrame, features: str = "features", dimensions: int | None = None, cost: str | None = None) -> DataFrame:
    """Element-wise mean and size of each cluster's points: ``cluster_id, n, center``.

    A cluster without points gives no row. With ``cost`` the sum of that
    column is added as ``cost``.
    """
    if dimensions is None:
        dimensions = assigned.select(F.size(features)).first()[0]
    aggs = [F.count(F.lit(1)).alias("n"), *_mean_aggs(features, dimensions)]
    if cost:
        aggs.append(F.sum(cost).alias("cost"))
    means = assigned.groupBy("cluster_id").agg(*aggs)
    extra = ["cost"] if cost else []
    return means.select(
        "cluster_id", "n", F.array(*[F.col(f"_m{i}") for i in range(dimensions)]).alias("center"), *extra
    )


def sizes(points: DataFrame, centres: list[Centre], features: str = "features") -> tuple[list[Centre], float]:
    """Centres unchanged, with their live sizes; centres with no point are dropped."""
    best = nearest(features, centres)
    rows = (
        points.select(best.alias("b"))
        .groupBy(F.col("b.cluster_id").alias("cluster_id"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("b.sq").alias("cost"))
        .collect()
    )
    by_id = {c.cluster_id: c for c in centres}
    out = [Centre(r["cluster_id"], int(r["n"]), by_id[r["cluster_id"]].center) for r in rows]
    return sorted(out, key=lambda c: c.cluster_id), float(sum(r["cost"] for r in rows))


@dataclass
class KMeansRun:
    centres: list[Centre]
    history: list[tuple[int, int, float]]
    rounds: int


def kmeans(points: DataFrame, centres: list[Centre], iterations: int = 10, features: str = "features") -> KMeansRun:
    """Lloyd's algorithm for a fixed number of rounds, no early stop.

    A centre without points vanishes for good, so fewer centres than given
    may return. Sizes are recounted against the final centres. ``history``
    holds ``(round, k, cost)`` for the centres in force before each update
    and for the final centres.
    """
    current = validate_centres(centres)
    persisted = points.select(features).persist()
    validate_centres(centres, feature_length(persisted, len(current[0].center), features))
    history = []
    try:
        for r in range(iterations):
            new, cost = update(persisted, current, features)
            history.append((r, len(current), cost))
            current = new
            if not current:
                break
        final, cost = sizes(persisted, current, features) if current else ([], 0.0)
        history.append((iterations, len(current), cost))
    finally:
        persisted.unpersist()
    return KMeansRun(final, history, iterations)


def kmeans_until_stable(
    points: DataFrame, centres: list[Centre], max_rounds: int = 100, features: str = "features"
) -> KMeansRun:
    """Lloyd rounds until reassignment leaves every point with its centre.

    Each round moves the centres to the means of their points, then
    reassigns; the run stops after the first update whose reassignment moves
    no point, or after ``max_rounds`` updates. ``rounds`` counts updates.
    """
    current = validate_centres(centres)
    persisted = points.select(features).persist()
    validate_centres(centres, feature_length(persisted, len(current[0].center), features))
    rounds = 0
    try:
        moved, _ = update(persisted, current, features)
        previous = current
        current = moved
        rounds = 1
        while rounds < max_rounds:
            before = nearest(features, previous)["cluster_id"]
            after = nearest(features, current)
            d = len(current[0].center)
            rows = (
                persisted.select(F.col(features), after.alias("b"), (before != after["cluster_id"]).alias("moved"))
                .groupBy(F.col("b.cluster_id").alias("cluster_id"))
                .agg(
                    F.count(F.lit(1)).alias("n"),
                    F.sum(F.col("moved").cast("long")).alias("moved"),
                    *_mean_aggs(features, d),
                )
                .collect()
            )
            if sum(r["moved"] for r in rows) == 0:
                break
            previous = current
            current = sorted(
                [Centre(r["cluster_id"], int(r["n"]), tuple(float(r[f"_m{i}"]) for i in range(d))) for r in rows],
                key=lambda c: c.cluster_id,
            )
            rounds += 1
        final, _ = sizes(persisted, current, features)
    finally:
        persisted.unpersist()
    return KMeansRun(final, [], rounds)


def growing_kmeans(
    points: DataFrame, most: int, dimensions: int, tolerance: float = 0.005, features: str = "features"
) -> list[tuple[list[Centre], float]]:
    """Centres and cost of k-means with 1, 2, ... ``most`` clusters; nothing without points.

    Each clustering continues the last one with one more centre, and ends
    when another round would lower its cost by no more than ``tolerance``.
    """
    persisted = points.select(features).persist()
    runs: list[tuple[list[Centre], float]] = []
    try:
        centres, _ = update(persisted, [Centre("1", 0, (0.0,) * dimensions)], features)
        while centres and len(runs) < most:
            settled = _settle(persisted, centres, len(runs) + 1, tolerance, features)
            # Every distinct point has its centre already: nothing can change.
            runs.append(settled or runs[-1])
            centres = runs[-1][0]
    finally:
        persisted.unpersist()
    return runs


def _settle(
    points: DataFrame, centres: list[Centre], k: int, tolerance: float, features: str
) -> tuple[list[Centre], float] | None:
    """Lloyd rounds over ``k`` centres, refilled when one is missing; None if there is no point to add."""
    last = None
    while True:
        while len(centres) < k:
            extra = _uncovered_point(points, centres, features)
            if extra is None:
                return last
            free = next(str(i) for i in range(1, k + 1) if str(i) not in {c.cluster_id for c in centres})
            centres, last = [*centres, Centre(free, 0, extra)], None
        moved, cost = update(points, centres, features)
        if len(moved) == len(centres):
            if last and cost >= (1 - tolerance) * last[1]:
                return last
            last = centres, cost
        centres = moved


def _uncovered_point(points: DataFrame, centres: list[Centre], features: str) -> tuple[float, ...] | None:
    """A point that is no centre, drawn with chances that grow with the squared distance to the nearest centre."""
    squared = nearest(features, centres)["sq"]
    # Of exponential waiting times, the shortest falls to a point in proportion to its rate.
    uniform = (F.pmod(F.xxhash64(features, F.lit(len(centres))), F.lit(1 << 52)) + 1) / float((1 << 52) + 1)
    waiting = points.select(features, squared.alias("sq")).where(F.col("sq") > 0)
    drawn = waiting.agg(F.min_by(features, F.struct(-F.ln(uniform) / F.col("sq"), F.col(features)))).first()[0]
    return tuple(drawn) if drawn else None


def random_centres(k: int, dimensions: int, seed: int) -> list[Centre]:
    """``k`` centres with ids ``'1'..'k'``, size 0, coordinates uniform in [0, 1)."""
    import random

    rng = random.Random(seed)
    return [Centre(str(i), 0, tuple(rng.random() for _ in range(dimensions))) for i in range(1, k + 1)]


# Distance bins used to find the trimming cut: 64 bins per doubling.
_BINS_PER_OCTAVE = 64
_ZERO_BIN = -(10**6)


def _distance_bin(level: int) -> Column:
    """Logarithmic distance bin; each level splits the bins of the one before into 1024."""
    scale = float(_BINS_PER_OCTAVE * (1024**level))
    return (
        F.when(F.col("distance") > 0, F.floor(F.log2(F.col("distance")) * F.lit(scale)))
        .otherwise(F.lit(_ZERO_BIN))
        .cast("long")
    )


def _split_bins(rows: DataFrame, level: int, cols: list[str]) -> tuple[DataFrame, DataFrame, int]:
    """Keep whole bins before the cut, drop whole bins after it, return the bin holding it.

    ``rows`` carry ``_need``: how many of the cluster's rows (farthest first)
    are still to be dropped. Returns the kept rows, the boundary rows (whose
    ``_need`` now counts within their bin) and the number of boundary rows.
    """
    binned = rows.withColumn("_bin", _distance_bin(level))
    hist = binned.groupBy("cluster_id", "_bin").agg(F.count(F.lit(1)).alias("_bn"), F.first("_need").alias("_drop"))
    farther = Window.partitionBy("cluster_id").orderBy(F.desc("_bin")).rowsBetween(Window.unboundedPreceding, -1)
    plan = (
        hist.withColumn("_above", F.coalesce(F.sum("_bn").over(farther), F.lit(0)))
        .withColumn(
            "_action",
            F.when(F.col("_above") + F.col("_bn") <= F.col("_drop"), F.lit("drop"))
            .when(F.col("_above") >= F.col("_drop"), F.lit("keep"))
            .otherwise(F.lit("cut")),
        )
        .withColumn("_left", F.col("_drop") - F.col("_above"))
        .select("cluster_id", "_bin", "_action", "_left", "_bn")
    )
    # One row per (cluster, bin): bounded by k times the number of distance
    # bins. Saved once, it is both joined back and read for the boundary size.
    plan = cut_lineage(plan)
    boundary_rows = plan.where(F.col("_action") == "cut").agg(F.sum("_bn")).first()[0] or 0
    joined = binned.join(broadcast_bounded(plan.drop("_bn")), ["cluster_id", "_bin"])
    kept = joined.where(F.col("_action") == "keep").select(*cols)
    boundary = joined.where(F.col("_action") == "cut").select(*cols, F.col("_left").alias("_need"))
    return kept, boundary, boundary_rows


def trim_outliers(
    assigned: DataFrame,
    fraction: float,
    features: str = "features",
    tie_cols: list[str] | None = None,
    max_boundary: int = 1_000_000,
) -> DataFrame:
    """Drop each cluster's ``floor(stored_n * fraction)`` farthest points.

    ``assigned`` carries ``cluster_id``, ``stored_n``, ``distance`` and the
    feature array. Points are ordered by distance descending, then features
    ascending (then ``tie_cols``). The cut is exact without sorting whole
    clusters: points are binned on a logarithmic distance scale, per-bin
    counts locate the bin holding the cut, bins beyond it are dropped or kept
    whole, and only the boundary bin is ranked. A boundary bin holding more
    than ``max_boundary`` rows is split again into 1024 finer bins (up to
    three levels). Identical points are counted rather than ranked one by
    one, so a cluster made of many copies of one point is still cut in a
    single small step.
    """
    if not (0 <= fraction <= 1):
        raise ValueError(f"fraction must be in [0, 1], got {fraction}")
    ties = list(tie_cols or [])
    cols = list(assigned.columns)
    drop_n = F.floor(F.col("stored_n").cast("double") * F.lit(float(fraction))).cast("long")
    boundary = assigned.withColumn("_need", drop_n)
    kept_parts = []
    for level in range(3):
        kept, boundary, boundary_rows = _split_bins(boundary, level, cols)
        kept_parts.append(kept)
        if level == 2 or boundary_rows <= max_boundary:
            break
        boundary = cut_lineage(boundary)
    kept = kept_parts[0]
    for part in kept_parts[1:]:
        kept = kept.unionByName(part)

    distinct_points = boundary.groupBy(*cols, "_need").agg(F.count(F.lit(1)).alias("_copies"))
    order = Window.partitionBy("cluster_id").orderBy(
        F.desc("distance"), F.asc(features), *[F.asc(c) for c in ties]
    ).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_copies").over(order), F.lit(0))
    dropped_here = F.least(F.col("_copies"), F.greatest(F.lit(0), F.col("_need") - before))
    survivors = (
        distinct_points.withColumn("_keep", (F.col("_copies") - dropped_here).cast("int"))
        .where(F.col("_keep") > 0)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_keep"))))
        .select(*cols)
    )
    return kept.unionByName(survivors)
