"""Streaming jobs: running counts kept current while records arrive.

Each job reads its large table (photos, expression readings or
measurements) as an append-only file stream, joins the small static side,
and keeps running aggregates in Spark's checkpointed state store. Changed
rows of every micro-batch go to a keyed changelog table (see
:mod:`trifold.streaming.changelog`). Restarting from the same state folder
resumes after the last committed batch, so no record is lost or counted
twice. No watermark is set: late records still update their groups.

The functions run the stream until every file present has been processed
(``availableNow``) and return the current table; called again with the
same ``state_dir`` after more files arrive, they pick up only the new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trifold.functions.cytometry import all_present, feature_columns, in_gate
from trifold.functions.genes import ACTIVE_THRESHOLD, is_active
from trifold.functions.photos import clean_tags, locality_key
from trifold.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_bounded, broadcast_if_small
from trifold.operators.ranking import top_k
from trifold.plans import cytometry as cy
from trifold.plans import genes as gn
from trifold.plans import photos as ph
from trifold.sources import tables
from trifold.streaming.changelog import apply_changes, read_committed, read_current, stream_path, write_committed

# Batches between compactions of a changelog table into a snapshot.
COMPACT_EVERY = 20
# Parts over which the records of one key are spread in a shuffled stream join.
KEY_PARTS = 16


def _source(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None) -> DataFrame:
    # Files older than this, counted from the newest, would be skipped without a word.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(stream_path(path))


def _join_static(stream: DataFrame, static: DataFrame, key: str, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join a stream to a static table whose size depends on the data.

    A small table is broadcast. Micro-batches run without adaptive skew
    handling, so with a larger one the records of each key are spread over
    several parts by their hash and the table is repeated for each part: no
    task gets all records of a hot key.
    """
    small = broadcast_if_small(static, max_broadcast_rows)
    if small is not static:
        return stream.join(small, key)
    spread = stream.withColumn("_part", F.pmod(F.xxhash64(*stream.columns), F.lit(KEY_PARTS)).cast("int"))
    repeated = static.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(KEY_PARTS - 1))))
    return spread.join(repeated, [key, "_part"]).drop("_part")


def _run(df: DataFrame, batch_fn, state_dir: str) -> None:
    query = (
        df.writeStream.outputMode("update")
        .foreachBatch(batch_fn)
        .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _keyed_counts(
    spark: SparkSession, counts: DataFrame, state_dir: str, name: str, keys: list[str], schema: str, compact_every: int
) -> DataFrame:
    table = f"{state_dir.rstrip('/')}/{name}"

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_changes(spark, batch, batch_id, table, keys, schema, compact_every)

    _run(counts, apply, state_dir)
    return read_current(spark, table, keys, schema)


def locality_photo_counts(
    spark: SparkSession,
    photos_path: str,
    places: DataFrame,
    state_dir: str,
    max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Photo records per locality, kept current over a photo stream."""
    stream = _source(spark, photos_path, tables.PHOTOS, max_files_per_trigger)
    counts = (
        _join_static(stream, ph.place_localities(places), "place_id")
        .groupBy("locality")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return _keyed_counts(
        spark, counts, state_dir, "locality_counts", ["locality"], "locality string, n bigint", compact_every
    )


def hourly_locality_uploads(
    spark: SparkSession,
    photos_path: str,
    places: DataFrame,
    state_dir: str,
    max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Photo records per locality and hour of upload, updated as late records arrive."""
    stream = _source(spark, photos_path, tables.PHOTOS, max_files_per_trigger)
    counts = (
        _join_static(stream, ph.place_localities(places), "place_id")
        .groupBy(F.window("uploaded_at", "1 hour").start.alias("window_start"), "locality")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return _keyed_counts(
        spark,
        counts,
        state_dir,
        "hourly_counts",
        ["window_start", "locality"],
        "window_start timestamp_ntz, locality string, n bigint",
        compact_every,
    )


def cancer_type_counts(
    spark: SparkSession,
    expression_path: str,
    patients: DataFrame,
    state_dir: str,
    gene: int = gn.GENE,
    threshold: float = ACTIVE_THRESHOLD,
    max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Per cancer type, diagnosis and active reading pairs, kept current over a reading stream.

    The static side holds one row per (patient, disease) with its number of
    diagnosis tokens, so each active reading adds that many pairs.
    """
    stream = _source(spark, expression_path, tables.EXPRESSION, max_files_per_trigger)
    diagnoses = gn.cancer_diagnoses(patients).groupBy("patient_id", "disease").agg(F.count(F.lit(1)).alias("dn"))
    active = stream.where(
        is_active(F.col("gene_id"), F.col("expression_value"), threshold) & (F.col("gene_id") == F.lit(gene))
    )
    counts = _join_static(active, diagnoses, "patient_id").groupBy("disease").agg(F.sum("dn").alias("n"))
    return _keyed_counts(
        spark, counts, state_dir, "cancer_counts", ["disease"], "disease string, n bigint", compact_every
    )


def weekly_cancer_type_counts(
    spark: SparkSession,
    readings_path: str,
    patients: DataFrame,
    state_dir: str,
    gene: int = gn.GENE,
    threshold: float = ACTIVE_THRESHOLD,
    max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Per week and cancer type, diagnosis and active reading pairs: ``week_start, disease, n``.

    Weeks start on Monday. A reading counts in the week it was read, however
    late it arrives. Records with one ``reading_id`` are copies and count once,
    however far apart they arrive, so the ids of all active readings of the
    gene stay in the stream's state. Each batch writes the weeks it changed.
    """
    stream = _source(spark, readings_path, tables.TIMED_READINGS, max_files_per_trigger)
    active = stream.where(
        is_active(F.col("gene_id"), F.col("expression_value"), threshold) & (F.col("gene_id") == F.lit(gene))
    )
    day = F.to_date("read_at")
    readings = active.dropDuplicates(["reading_id"]).select("patient_id", F.date_sub(day, F.weekday(day)).alias("week_start"))
    diagnoses = gn.cancer_diagnoses(patients).groupBy("patient_id", "disease").agg(F.count(F.lit(1)).alias("dn"))
    counts = _join_static(readings, diagnoses, "patient_id").groupBy("week_start", "disease").agg(F.sum("dn").alias("n"))
    return _keyed_counts(
        spark, counts, state_dir, "weekly_counts", ["week_start", "disease"], "week_start date, disease string, n bigint", compact_every
    )


def researcher_counts(
    spark: SparkSession,
    measurements_path: str,
    experiments: DataFrame,
    state_dir: str,
    dimensions: int = 3,
    max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Valid measurements per researcher, kept current over a measurement stream."""
    stream = _source(spark, measurements_path, tables.MEASUREMENTS, max_files_per_trigger)
    valid = stream.where(in_gate(F.col("fsc_a"), F.col("ssc_a")) & all_present(feature_columns(dimensions)))
    researchers = cy.explode_researchers(experiments).select("sample_id", "researcher")
    counts = _join_static(valid, researchers, "sample_id").groupBy("researcher").agg(F.count(F.lit(1)).alias("n"))
    return _keyed_counts(
        spark, counts, state_dir, "researcher_counts", ["researcher"], "researcher string, n bigint", compact_every
    )


_PHOTO_COUNTS = "locality string, n bigint"
_TAG_COUNTS = "locality string, tag string, n bigint"
_REPORT = "rank int, locality string, n bigint, top_tags array<struct<tag:string,n:bigint>>"


def top_locality_tags(
    spark: SparkSession,
    photos_path: str,
    places: DataFrame,
    state_dir: str,
    k: int = ph.TOP_LOCALITIES,
    tags_k: int = ph.TOP_TAGS,
    max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """The top-locality tag report, republished after every micro-batch.

    One stateful aggregation keeps counts for every (locality, tag) of every
    locality; a row with a null tag counts the locality's photo records.
    Photo and tag counts go to tables of their own. After each batch the top
    localities are picked from the small photo counts, and only their tag
    counts are read to write the report as that batch's snapshot.
    """
    stream = _source(spark, photos_path, tables.PHOTOS, max_files_per_trigger)
    located = _join_static(stream, ph.place_localities(places), "place_id")
    tokens = F.coalesce(clean_tags(F.col("tags"), F.col("date_taken")), F.array().cast("array<string>"))
    marks = F.concat(F.array(F.lit(None).cast("string")), tokens)
    counts = (
        located.select("locality", F.explode(marks).alias("tag"))
        .where(F.col("tag").isNull() | (F.instr(locality_key(F.col("locality")), F.col("tag")) == 0))
        .groupBy("locality", "tag")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    root = state_dir.rstrip("/")
    photo_table, tag_table = f"{root}/photo_counts", f"{root}/tag_counts"
    report_table = f"{root}/report"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        photo_changes = batch.where(F.col("tag").isNull()).select("locality", "n")
        apply_changes(spark, photo_changes, batch_id, photo_table, ["locality"], _PHOTO_COUNTS, compact_every)
        tag_changes = batch.where(F.col("tag").isNotNull())
        apply_changes(spark, tag_changes, batch_id, tag_table, ["locality", "tag"], _TAG_COUNTS, compact_every)
        batch.unpersist()
        photo_counts = read_current(spark, photo_table, ["locality"], _PHOTO_COUNTS)
        tag_counts = read_current(spark, tag_table, ["locality", "tag"], _TAG_COUNTS)
        write_committed(tag_report_from_counts(photo_counts, tag_counts, k, tags_k), report_table, batch_id)

    _run(counts, publish, state_dir)
    reports = read_committed(spark, report_table)
    if reports is None:
        return spark.createDataFrame([], _REPORT)
    last = reports.agg(F.max("batch")).first()[0]
    return reports.where(F.col("batch") == F.lit(last)).drop("batch")


def tag_report_from_counts(
    photo_counts: DataFrame, tag_counts: DataFrame, k: int = ph.TOP_LOCALITIES, tags_k: int = ph.TOP_TAGS
) -> DataFrame:
    """Build the top-locality tag report from running photo and tag counts.

    The ``k`` names are known before the tag counts are read, so the filter on
    them reaches the files.
    """
    top = broadcast_bounded(top_k(photo_counts, [F.desc("n"), F.asc("locality")], k).select("rank", "locality", "n"))
    names = [r["locality"] for r in top.select("locality").collect()]
    return ph.attach_top_tags(top, ph.ranked_tag_list(tag_counts.where(F.col("locality").isin(names)), tags_k))
