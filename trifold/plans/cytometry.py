"""Cytometry jobs: researcher counts, marker summaries and k-means clustering.

Measurements are the large table, grouped by sample with skewed sample
sizes. Researcher jobs count measurements per sample first (partial
aggregation folds the big samples map-side) and only then join the small
sample metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trifold.functions.cytometry import (
    DEFAULT_FEATURES,
    GATE_HIGH,
    GATE_LOW,
    all_finite,
    all_present,
    feature_columns,
    in_gate,
    is_finite,
    researcher_names,
)
from trifold.operators import clustering as cl
from trifold.operators.joins import broadcast_if_small
from trifold.session import cut_lineage
from trifold.sources.tables import MARKERS

ITERATIONS = 10
TRIM_FRACTION = 0.1
CENTRE_COORDINATES = ["ly6c", "cd11b", "sca1"]


# ---------------------------------------------------------------- samples


def explode_researchers(experiments: DataFrame) -> DataFrame:
    """One row per researcher named on a sample: ``sample_id, pos, researcher``."""
    return experiments.where(F.col("researchers").isNotNull()).select(
        "sample_id", F.posexplode(researcher_names(F.col("researchers"))).alias("pos", "researcher")
    ).select("sample_id", (F.col("pos") + 1).cast("int").alias("pos"), "researcher")


def sample_researchers(experiments: DataFrame) -> DataFrame:
    """One row per researcher named on a sample: ``sample_id, pos, researcher``."""
    return explode_researchers(experiments)


def gate_measurements(measurements: DataFrame, low: int = GATE_LOW, high: int = GATE_HIGH) -> DataFrame:
    """Records whose forward and side scatter both lie in the inclusive gate."""
    return measurements.where(in_gate(F.col("fsc_a"), F.col("ssc_a"), low, high))


def select_markers(measurements: DataFrame, dimensions: int = 3) -> DataFrame:
    """Add the selected markers as ``features``, dropping records missing one (NaN allowed).

    Three dimensions select Ly6C, CD11b and SCA1; more select the first d
    markers; d is clamped to 3..14.
    """
    cols = feature_columns(dimensions)
    return measurements.where(all_present(cols)).withColumn("features", F.array(*[F.col(c) for c in cols]))


def valid_measurements(measurements: DataFrame, dimensions: int = 3) -> DataFrame:
    """Records inside the scatter gate whose selected markers are present (NaN allowed)."""
    return gate_measurements(measurements).where(all_present(feature_columns(dimensions)))


def researcher_measurements(researchers: DataFrame, measurements: DataFrame) -> DataFrame:
    """Researcher rows joined to their samples' measurements, as ``researcher, weight``.

    Measurements are counted per sample before the join, so the join sees
    one row per sample however large (or skewed) the samples are.
    """
    per_sample = measurements.groupBy("sample_id").agg(F.count(F.lit(1)).alias("weight"))
    return researchers.join(per_sample, "sample_id").select("researcher", "weight")


def researcher_measurement_counts(measurements: DataFrame, experiments: DataFrame, dimensions: int = 3) -> DataFrame:
    """Valid measurements per researcher; every researcher on a sample gets its full count."""
    pairs = researcher_measurements(explode_researchers(experiments), valid_measurements(measurements, dimensions))
    return pairs.groupBy("researcher").agg(F.sum("weight").alias("n"))


def measurement_quarantine(measurements: DataFrame) -> DataFrame:
    """Records the cytometry jobs cannot use, with the first reason."""
    cols = list(DEFAULT_FEATURES)
    reason = (
        F.when(~in_gate(F.col("fsc_a"), F.col("ssc_a")), "bad_scatter")
        .when(~all_present(cols), "missing_marker")
        .when(~all_finite(cols), "non_finite")
    )
    return (
        measurements.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("sample_id", "fsc_a", "ssc_a", "reason")
    )


def usable_measurements(measurements: DataFrame) -> DataFrame:
    """Records that pass every check of :func:`measurement_quarantine`."""
    cols = list(DEFAULT_FEATURES)
    return measurements.where(in_gate(F.col("fsc_a"), F.col("ssc_a")) & all_present(cols) & all_finite(cols))


def marker_features(measurements: DataFrame, dimensions: int = 14) -> DataFrame:
    """Gated records with their selected markers present, as a feature array."""
    return select_markers(gate_measurements(measurements), dimensions).select(
        "sample_id", "fsc_a", "ssc_a", "features"
    )


def sample_marker_summary(measurements: DataFrame) -> DataFrame:
    """Per sample: gated events, mean of each finite marker, and non-finite counts per marker."""
    gated = measurements.where(in_gate(F.col("fsc_a"), F.col("ssc_a")))
    aggs = [F.count(F.lit(1)).alias("events")]
    for i, m in enumerate(MARKERS):
        finite = is_finite(F.col(m))
        aggs.append(F.avg(F.when(finite, F.col(m))).alias(f"_mean{i}"))
        aggs.append(F.count(F.when(~finite, 1)).alias(f"_miss{i}"))
    summary = gated.groupBy("sample_id").agg(*aggs)
    return summary.select(
        "sample_id",
        "events",
        F.array(*[F.col(f"_mean{i}") for i in range(len(MARKERS))]).alias("means"),
        F.array(*[F.col(f"_miss{i}") for i in range(len(MARKERS))]).alias("missing"),
    )


def orphan_measurement_samples(measurements: DataFrame, experiments: DataFrame) -> DataFrame:
    """Measurement sample ids with no metadata record, with record and gated counts."""
    per_sample = measurements.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(in_gate(F.col("fsc_a"), F.col("ssc_a")), 1)).alias("gated"),
    )
    known = experiments.select("sample_id").where(F.col("sample_id").isNotNull())
    return per_sample.join(known, "sample_id", "left_anti")


# ---------------------------------------------------------------- clustering


def cluster_points(measurements: DataFrame, dimensions: int = 3) -> DataFrame:
    """Points for clustering: gated records with finite selected markers, as ``features``."""
    cols = feature_columns(dimensions)
    return (
        select_markers(gate_measurements(measurements), dimensions)
        .where(all_finite(cols))
        .select("sample_id", "features")
    )


def assign_clusters(points: DataFrame, centroids: DataFrame) -> DataFrame:
    """Each point with its nearest centre: adds ``cluster_id``, ``distance``, ``stored_n``.

    The k centres travel in the plan as literals, so this is a narrow
    projection over the points: no join and no shuffle.
    """
    centres = load_centres(centroids)
    cl.validate_centres(centres, cl.feature_length(points, len(centres[0].center)))
    return cl.assign(points, centres)


def cluster_sizes(points: DataFrame, centroids: DataFrame) -> DataFrame:
    """Live point counts of the given centres, which stay in place.

    ``cluster_id, n, stored_n, center``; centres with no point are absent.
    Centres of another length than the points' features are refused.
    """
    centres = load_centres(centroids)
    cl.validate_centres(centres, cl.feature_length(points, len(centres[0].center)))
    counts = cl.assign(points, centres).groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n"))
    stored = cl.centres_frame(points.sparkSession, centres).select(
        "cluster_id", F.col("n").alias("stored_n"), "center"
    )
    # k rows, bounded by the number of centres.
    return counts.join(F.broadcast(stored), "cluster_id").select("cluster_id", "n", "stored_n", "center")


def random_centroids(spark, k: int = 5, dimensions: int = 3, seed: int = 0) -> DataFrame:
    """``k`` centres with ids ``'1'..'k'``, size 0, coordinates uniform in [0, 1)."""
    d = len(feature_columns(dimensions))
    return cl.centres_frame(spark, cl.random_centres(k, d, seed))


def load_centres(centroids: DataFrame, dimensions: int | None = None) -> list[cl.Centre]:
    """Centres from a centroid table (k rows), validated.

    Accepts the stored table (``cluster_id, n`` and coordinate columns) or a
    clustering result (``cluster_id, n, center``). With ``dimensions``,
    centres of another length than the points' features are refused.
    """
    length = len(feature_columns(dimensions)) if dimensions is not None else None
    if "center" in centroids.columns:
        rows = centroids.select("cluster_id", "n", "center").collect()
        return cl.validate_centres(cl.centres_from_rows(rows), length)
    rows = centroids.select("cluster_id", "n", *CENTRE_COORDINATES).collect()
    return cl.validate_centres(cl.centres_from_rows(rows, CENTRE_COORDINATES), length)


def _result(spark, centres: list[cl.Centre]) -> DataFrame:
    return cl.centres_frame(spark, centres)


def cluster_measurements(
    measurements: DataFrame, centroids: DataFrame, iterations: int = ITERATIONS, dimensions: int = 3
) -> DataFrame:
    """k-means from the given centres: ``cluster_id, n, center`` per surviving centre."""
    centres = load_centres(centroids, dimensions)
    run = cl.kmeans(cluster_points(measurements, dimensions), centres, iterations)
    return _result(measurements.sparkSession, run.centres)


def cluster_measurements_random_init(
    measurements: DataFrame, k: int = 5, iterations: int = ITERATIONS, dimensions: int = 3, seed: int = 0
) -> DataFrame:
    """k-means from ``k`` centres drawn uniformly in the unit cube."""
    d = len(feature_columns(dimensions))
    run = cl.kmeans(cluster_points(measurements, dimensions), cl.random_centres(k, d, seed), iterations)
    return _result(measurements.sparkSession, run.centres)


def kmeans_cost_per_round(
    measurements: DataFrame, centroids: DataFrame, iterations: int = ITERATIONS, dimensions: int = 3
) -> DataFrame:
    """Number of centres and k-means cost before every update and after the last."""
    run = cl.kmeans(cluster_points(measurements, dimensions), load_centres(centroids, dimensions), iterations)
    spark = measurements.sparkSession
    return spark.createDataFrame(run.history, "round int, k int, cost double")


def kmeans_until_converged(
    measurements: DataFrame, centroids: DataFrame, max_rounds: int = 100, dimensions: int = 3
) -> DataFrame:
    """k-means until reassignment moves no point, with the number of updates."""
    run = cl.kmeans_until_stable(cluster_points(measurements, dimensions), load_centres(centroids, dimensions), max_rounds)
    return _result(measurements.sparkSession, run.centres).withColumn("rounds", F.lit(run.rounds).cast("int"))


def measurement_cluster_assignment(measurements: DataFrame, centroids: DataFrame, dimensions: int = 3) -> DataFrame:
    """Every clustering point with its nearest given centre and distance."""
    assigned = assign_clusters(cluster_points(measurements, dimensions), centroids)
    return assigned.select("sample_id", "features", "cluster_id", "distance", "stored_n")


def centroid_sizes(measurements: DataFrame, centroids: DataFrame, dimensions: int = 3) -> DataFrame:
    """Live point counts of the given centres, which stay in place."""
    return cluster_sizes(cluster_points(measurements, dimensions), centroids)


def cluster_means_one_round(measurements: DataFrame, centroids: DataFrame, dimensions: int = 3) -> DataFrame:
    """One k-means update: mean and size of the points nearest each given centre."""
    assigned = assign_clusters(cluster_points(measurements, dimensions), centroids)
    return cl.cluster_means(assigned, dimensions=len(feature_columns(dimensions)))


def trimmed_measurements(
    measurements: DataFrame, centroids: DataFrame, fraction: float = TRIM_FRACTION, dimensions: int = 3
) -> DataFrame:
    """Points surviving the removal of each cluster's farthest ``fraction`` of its stored size."""
    assigned = cl.assign(cluster_points(measurements, dimensions), load_centres(centroids, dimensions))
    survivors = cl.trim_outliers(assigned, fraction, tie_cols=["sample_id"])
    return survivors.select("sample_id", "features", "cluster_id", "distance")


def recluster_without_outliers(
    measurements: DataFrame,
    centroids: DataFrame,
    fraction: float = TRIM_FRACTION,
    iterations: int = ITERATIONS,
    dimensions: int = 3,
) -> DataFrame:
    """Trim each cluster's farthest points (by stored size), then k-means from the same centres."""
    centres = load_centres(centroids, dimensions)
    # The trim reads the assigned points three times (histogram, kept bins,
    # boundary bin); keep them for the duration of the run.
    assigned = cl.assign(cluster_points(measurements, dimensions), centres).persist()
    try:
        survivors = cl.trim_outliers(assigned, fraction, tie_cols=["sample_id"]).select("features")
        run = cl.kmeans(survivors, centres, iterations)
    finally:
        assigned.unpersist()
    return _result(measurements.sparkSession, run.centres)


def cluster_then_trim(
    measurements: DataFrame,
    centroids: DataFrame,
    fraction: float = TRIM_FRACTION,
    iterations: int = ITERATIONS,
    dimensions: int = 3,
) -> DataFrame:
    """k-means, then trim against its result and re-cluster from those centres."""
    first = cluster_measurements(measurements, centroids, iterations, dimensions)
    return recluster_without_outliers(measurements, first, fraction, iterations, dimensions)


def final_assignment(
    measurements: DataFrame, centroids: DataFrame, iterations: int = ITERATIONS, dimensions: int = 3
) -> DataFrame:
    """Points assigned to the final k-means centres."""
    points = cluster_points(measurements, dimensions)
    run = cl.kmeans(points, load_centres(centroids, dimensions), iterations)
    if not run.centres:
        return cl.assign(points.limit(0), [cl.Centre("", 0, (0.0,) * len(feature_columns(dimensions)))])
    return cl.assign(points, run.centres)


def sample_cluster_composition(
    measurements: DataFrame, centroids: DataFrame, iterations: int = ITERATIONS, dimensions: int = 3
) -> DataFrame:
    """Share of each sample's points in each final k-means cluster."""
    counts = (
        final_assignment(measurements, centroids, iterations, dimensions)
        .groupBy("sample_id", "cluster_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # At most k rows per sample after the aggregation.
    total = F.sum("n").over(Window.partitionBy("sample_id"))
    return counts.withColumn("share", F.col("n").cast("double") / total.cast("double"))


def researcher_cluster_counts(
    measurements: DataFrame,
    experiments: DataFrame,
    centroids: DataFrame,
    iterations: int = ITERATIONS,
    dimensions: int = 3,
) -> DataFrame:
    """Per researcher and final cluster, pairs of researcher rows and points of their samples."""
    per_sample = (
        final_assignment(measurements, centroids, iterations, dimensions)
        .groupBy("sample_id", "cluster_id")
        .agg(F.count(F.lit(1)).alias("m"))
    )
    return (
        sample_researchers(experiments)
        .join(per_sample, "sample_id")
        .groupBy("researcher", "cluster_id")
        .agg(F.sum("m").alias("n"))
    )


def approx_cluster_distance_quantiles(
    measurements: DataFrame, centroids: DataFrame, accuracy: int = 10000, dimensions: int = 3
) -> DataFrame:
    """Per given centre, exact point count and sketched distance quantiles (0.5, 0.9, 0.99).

    ``percentile_approx`` keeps a mergeable quantile sketch per centre; its
    rank error is at most n / accuracy, and every estimate is a member
    distance.
    """
    assigned = cl.assign(cluster_points(measurements, dimensions), load_centres(centroids, dimensions))
    q = F.percentile_approx("distance", [0.5, 0.9, 0.99], accuracy)
    return assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "cluster_id", "n", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99")
    )


# ---------------------------------------------------------------- text lines


def centroid_lines(result: DataFrame) -> DataFrame:
    """``id⇥n⇥x1⇥x2…`` lines of a clustering result, with ``cluster_id``."""
    line = F.concat_ws(
        "\t", F.col("cluster_id"), F.col("n").cast("string"), F.array_join(F.col("center").cast("array<string>"), "\t")
    )
    return result.select("cluster_id", line.alias("line"))


# ---------------------------------------------------------------- further reports


def researcher_sample_counts(experiments: DataFrame) -> DataFrame:
    """Per researcher: researcher rows, distinct samples and distinct experiments."""
    rows = experiments.where(F.col("researchers").isNotNull()).select(
        "sample_id", "experiment", F.explode(researcher_names(F.col("researchers"))).alias("researcher")
    )
    return rows.groupBy("researcher").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("sample_id").alias("samples"),
        F.countDistinct("experiment").alias("experiments"),
    )


def cluster_marker_profiles(
    measurements: DataFrame, centroids: DataFrame, iterations: int = ITERATIONS, dimensions: int = 3
) -> DataFrame:
    """Per final k-means cluster: its size and the mean of each of the 14 markers.

    Points are clustered as in :func:`cluster_measurements`; each marker's
    mean covers the cluster's points where that marker is finite.
    """
    cols = feature_columns(dimensions)
    points = select_markers(gate_measurements(measurements), dimensions).where(all_finite(cols))
    run = cl.kmeans(points.select("features"), load_centres(centroids, dimensions), iterations)
    assigned = cl.assign(points, run.centres)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(F.when(is_finite(F.col(m)), F.col(m))).alias(f"_m{i}") for i, m in enumerate(MARKERS)]
    profile = assigned.groupBy("cluster_id").agg(*aggs)
    return profile.select(
        "cluster_id", "n", F.array(*[F.col(f"_m{i}") for i in range(len(MARKERS))]).alias("means")
    )


def sample_gate_yield(measurements: DataFrame, experiments: DataFrame) -> DataFrame:
    """Per sample: events, those inside the scatter gate, those usable for clustering, and the instrument.

    The instrument comes from the sample's metadata (null for samples without
    it; repeated metadata records are copies, so the smallest value is taken).
    """
    cols = list(DEFAULT_FEATURES)
    gated = in_gate(F.col("fsc_a"), F.col("ssc_a"))
    per_sample = measurements.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(gated, 1)).alias("gated"),
        F.count(F.when(gated & all_finite(cols), 1)).alias("usable"),
    )
    instruments = experiments.groupBy("sample_id").agg(F.min("instrument").alias("instrument"))
    return per_sample.join(instruments, "sample_id", "left").select(
        "sample_id", "instrument", "events", "gated", "usable",
        (F.col("usable").cast("double") / F.col("events").cast("double")).alias("usable_share"),
    )


def researcher_instrument_usage(measurements: DataFrame, experiments: DataFrame, dimensions: int = 3) -> DataFrame:
    """Per researcher and instrument: distinct samples and valid measurements credited to them.

    Researcher rows come from every experiments record (copies repeat them,
    as in the researcher counts); each row is credited with all valid
    measurements of its sample.
    """
    rows = experiments.where(F.col("researchers").isNotNull()).select(
        "sample_id", "instrument", F.explode(researcher_names(F.col("researchers"))).alias("researcher")
    )
    per_sample = valid_measurements(measurements, dimensions).groupBy("sample_id").agg(F.count(F.lit(1)).alias("m"))
    return (
        rows.join(per_sample, "sample_id", "left")
        .groupBy("researcher", "instrument")
        .agg(F.countDistinct("sample_id").alias("samples"), F.coalesce(F.sum("m"), F.lit(0)).alias("measurements"))
    )


def cluster_stability(
    measurements: DataFrame, centroids: DataFrame, iterations: int = ITERATIONS, dimensions: int = 3
) -> DataFrame:
    """Per sample, points and those nearest another centre after k-means than before: ``sample_id, n, changed``."""
    points = cluster_points(measurements, dimensions)
    stored = load_centres(centroids, dimensions)
    # Without points no centre is left, and there is nothing to compare.
    final = cl.kmeans(points, stored, iterations).centres or stored
    changed = cl.nearest("features", stored)["cluster_id"] != cl.nearest("features", final)["cluster_id"]
    return points.groupBy("sample_id").agg(F.count("*").alias("n"), F.count_if(changed).alias("changed"))


def cluster_shares_over_time(
    measurements: DataFrame,
    experiments: DataFrame,
    centroids: DataFrame,
    iterations: int = ITERATIONS,
    dimensions: int = 3,
) -> DataFrame:
    """Mean share of every final cluster in the samples of each tissue and study day.

    Each sample weighs the same, whatever its number of points.
    """
    points = cluster_points(measurements, dimensions)
    stored = load_centres(centroids, dimensions)
    final = cl.kmeans(points, stored, iterations).centres or stored
    ids = [c.cluster_id for c in final]
    parts = [F.avg((F.col("cluster_id") == c).cast("double")).alias(f"share_{i}") for i, c in enumerate(ids)]
    samples = cl.assign(points, final).groupBy("sample_id").agg(*parts)
    known = experiments.groupBy("sample_id").agg(F.min(F.struct("kind", "day")).alias("about")).select("sample_id", "about.*")
    means = [F.struct(F.lit(c).alias("cluster_id"), F.avg(f"share_{i}").alias("share")) for i, c in enumerate(ids)]
    days = samples.join(known, "sample_id").groupBy("kind", "day").agg(F.count("*").alias("samples"), F.array(*means).alias("shares"))
    return days.select("kind", "day", "samples", F.inline("shares")).select("kind", "day", "cluster_id", "samples", "share")


def cluster_count_choice(measurements: DataFrame, max_clusters: int = 10, dimensions: int = 3) -> DataFrame:
    """Centres and cost of clusterings into 1 to ``max_clusters`` clusters: ``k, centers, cost``.

    Each clustering starts from the one before it and one more point, so the
    cost never rises. With fewer distinct points than ``k``, each has a centre.
    """
    runs = cl.growing_kmeans(cluster_points(measurements, dimensions), max_clusters, len(feature_columns(dimensions)))
    rows = [(k, [list(c.center) for c in centres], cost) for k, (centres, cost) in enumerate(runs, 1)]
    return measurements.sparkSession.createDataFrame(rows, "k int, centers array<array<double>>, cost double")


def instrument_marker_shift(measurements: DataFrame, experiments: DataFrame) -> DataFrame:
    """How differently each instrument reads each marker: ``instrument, marker, n, n_others, shift``.

    The shift is the greatest difference, over all values x, between the share
    of the instrument's values up to x and the same share among all other
    instruments (the two-sample Kolmogorov-Smirnov distance). Between two
    neighbouring values of an instrument its own share stays the same, so the
    greatest difference lies at one of its values or just before it.

    Values are counted first and then dealt out by ranges. Each range adds up
    its own counts, and the totals of earlier ranges are added as offsets, so
    no task sorts all values of a marker.
    """
    gated = gate_measurements(measurements)
    instruments = experiments.groupBy("sample_id").agg(F.min("instrument").alias("instrument"))
    readings = F.array(*[F.struct(F.lit(i).alias("marker"), F.col(m).alias("value")) for i, m in enumerate(MARKERS)])
    values = (
        gated.join(broadcast_if_small(instruments), "sample_id")
        .select("instrument", F.explode(readings).alias("reading")).select("instrument", "reading.*")
        .where(is_finite(F.col("value")))
    )
    counts = values.groupBy("marker", "value", "instrument").agg(F.count("*").alias("n"))
    ranges = int(measurements.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(counts.repartitionByRange(ranges, "marker", "value").withColumn("range", F.spark_partition_id()))

    totals = ranged.groupBy("range", "marker", "instrument").agg(F.sum("n").alias("n"))
    before = (Window.unboundedPreceding, -1)
    own, every = Window.partitionBy("marker", "instrument"), Window.partitionBy("marker")
    # One row per range, marker and instrument.
    offsets = cut_lineage(
        totals.select(
            "range", "marker", "instrument", F.sum("n").over(own).alias("own_total"), F.sum("n").over(every).alias("total"),
            F.coalesce(F.sum("n").over(own.orderBy("range").rowsBetween(*before)), F.lit(0)).alias("own_offset"),
            F.coalesce(F.sum("n").over(every.orderBy("range").rangeBetween(*before)), F.lit(0)).alias("offset"),
        )
    )
    local = Window.partitionBy("range", "marker")
    summed = ranged.select(
        "*", F.sum("n").over(local.orderBy("value")).alias("upto"),
        F.sum("n").over(Window.partitionBy("range", "marker", "value")).alias("here"),
        F.sum("n").over(Window.partitionBy("range", "marker", "instrument").orderBy("value")).alias("own_upto"),
    ).join(broadcast_if_small(offsets), ["range", "marker", "instrument"])
    others = F.col("total") - F.col("own_total")

    def difference(own_seen, seen):
        return F.abs(own_seen / F.col("own_total") - (seen - own_seen) / others)

    own_seen, seen = F.col("own_offset") + F.col("own_upto"), F.col("offset") + F.col("upto")
    shift = F.greatest(difference(own_seen, seen), difference(own_seen - F.col("n"), seen - F.col("here")))
    return summed.where(others > 0).groupBy("instrument", "marker", F.col("own_total").alias("n"), others.alias("n_others")).agg(
        F.max(shift).alias("shift")
    ).select("instrument", "marker", "n", "n_others", "shift")
