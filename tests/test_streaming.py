"""Streaming jobs: restarts neither lose nor double-count records."""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime, timedelta

import pytest

from trifold.plans import cytometry as cy
from trifold.plans import genes as gn
from trifold.plans import photos as ph
from trifold.plans import upserts as up
from trifold.sources import tables
from trifold.sources.tables import Tables
from trifold.streaming import queries as sq

from conftest import sf_dir


def _split(df, folder: str, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` parquet folders under ``folder``; return them in order."""
    df.repartition(parts).write.mode("overwrite").parquet(os.path.join(folder, "all"))
    files = sorted(f for f in os.listdir(os.path.join(folder, "all")) if f.endswith(".parquet"))
    return [os.path.join(folder, "all", f) for f in files]


def _stage(files: list[str], target: str) -> None:
    os.makedirs(target, exist_ok=True)
    for f in files:
        os.link(f, os.path.join(target, os.path.basename(f)))


def test_locality_counts_survive_restart(spark):
    t = Tables(spark, sf_dir("sf0.01"))
    scratch = tempfile.mkdtemp(prefix="trifold-stream-")
    files = _split(t.photos, scratch, 6)
    source = os.path.join(scratch, "incoming")
    state = os.path.join(scratch, "state")
    _stage(files[:3], source)
    sq.locality_photo_counts(spark, source, t.places, state, max_files_per_trigger=1).collect()
    _stage(files[3:], source)
    # A second run with the same state resumes after the committed batches.
    got = sq.locality_photo_counts(spark, source, t.places, state, max_files_per_trigger=2)
    want = ph.locality_photo_counts(t.photos, t.places)
    assert sorted(got.collect()) == sorted(want.collect())
    # Re-running with nothing new changes nothing.
    again = sq.locality_photo_counts(spark, source, t.places, state)
    assert sorted(again.collect()) == sorted(want.collect())


def test_top_locality_tags_stream_equals_batch(spark):
    t = Tables(spark, sf_dir("sf0.01"))
    scratch = tempfile.mkdtemp(prefix="trifold-stream-")
    files = _split(t.photos, scratch, 4)
    source = os.path.join(scratch, "incoming")
    state = os.path.join(scratch, "state")
    _stage(files[:2], source)
    sq.top_locality_tags(spark, source, t.places, state, max_files_per_trigger=1).collect()
    _stage(files[2:], source)
    got = sq.top_locality_tags(spark, source, t.places, state, max_files_per_trigger=1)
    want = ph.top_locality_tags(t.photos, t.places)
    assert got.orderBy("rank").collect() == want.orderBy("rank").collect()


def test_cancer_and_researcher_streams(spark):
    t = Tables(spark, sf_dir("sf0.01"))
    scratch = tempfile.mkdtemp(prefix="trifold-stream-")
    source = os.path.join(scratch, "expression")
    _stage(_split(t.expression, os.path.join(scratch, "e"), 3), source)
    got = sq.cancer_type_counts(spark, source, t.patients, os.path.join(scratch, "s1"), max_files_per_trigger=1)
    assert sorted(got.collect()) == sorted(gn.cancer_type_counts(t.patients, t.expression).collect())
    msource = os.path.join(scratch, "measurements")
    _stage(_split(t.measurements, os.path.join(scratch, "m"), 3), msource)
    got = sq.researcher_counts(spark, msource, t.experiments, os.path.join(scratch, "s2"), max_files_per_trigger=1)
    want = cy.researcher_measurement_counts(t.measurements, t.experiments)
    assert sorted(got.collect()) == sorted(want.collect())


def test_daily_upsert_resumes_after_any_stop(spark):
    t = Tables(spark, sf_dir("sf0.001"))
    table = os.path.join(tempfile.mkdtemp(prefix="trifold-upsert-"), "counts")
    want = {r["locality"]: r["n"] for r in ph.locality_photo_counts(t.photos, t.places).collect()}

    def merge(photos):
        return {r["locality"]: r["n"] for r in up.merge_daily_batches(spark, photos, t.places, table).collect()}

    merge(t.photos.where("uploaded_at < timestamp_ntz'2012-01-01'").repartition(4))
    assert merge(t.photos) == want
    # A stop may leave only some of the days' rows, or none.
    for folder in sorted(os.listdir(os.path.join(table, "merged"))):
        files = [f for f in os.listdir(os.path.join(table, "merged", folder)) if f.endswith(".parquet")]
        for name in files[: max(1, len(files) // 2)]:
            os.remove(os.path.join(table, "merged", folder, name))
    assert merge(t.photos) == want
    written = os.listdir(os.path.join(table, "counts"))
    assert merge(t.photos) == want and os.listdir(os.path.join(table, "counts")) == written


def _age(path: str, days: int) -> None:
    then = os.path.getmtime(path) - days * 86400
    os.utime(path, (then, then))


@pytest.mark.parametrize("name", ["photos", "hours", "tags", "cancer", "researchers"])
def test_files_that_arrive_late_are_counted(spark, name):
    t = Tables(spark, sf_dir("sf0.001"))
    scratch = tempfile.mkdtemp(prefix="trifold-late-")
    source, state = os.path.join(scratch, "incoming"), os.path.join(scratch, "state")
    table, run, batch = {
        "photos": (t.photos, lambda: sq.locality_photo_counts(spark, source, t.places, state), lambda: ph.locality_photo_counts(t.photos, t.places)),
        "hours": (t.photos, lambda: sq.hourly_locality_uploads(spark, source, t.places, state).groupBy("locality").agg({"n": "sum"}), lambda: ph.locality_photo_counts(t.photos, t.places)),
        "tags": (t.photos, lambda: sq.top_locality_tags(spark, source, t.places, state), lambda: ph.top_locality_tags(t.photos, t.places)),
        "cancer": (t.expression, lambda: sq.cancer_type_counts(spark, source, t.patients, state), lambda: gn.cancer_type_counts(t.patients, t.expression)),
        "researchers": (t.measurements, lambda: sq.researcher_counts(spark, source, t.experiments, state), lambda: cy.researcher_measurement_counts(t.measurements, t.experiments)),
    }[name]
    files = _split(table, scratch, 2)
    _age(files[1], 30)
    _stage(files[:1], source)
    run().collect()
    _stage(files[1:], source)
    assert sorted(map(tuple, run().collect())) == sorted(map(tuple, batch().collect()))


def test_stream_join_spreads_a_hot_key_without_broadcast(spark):
    records = spark.range(1000).selectExpr("id", "if(id < 900, 'hot', cast(id as string)) as place")
    static = spark.createDataFrame([("hot", "a"), ("950", "b")], "place string, locality string")
    joined = sq._join_static(records, static, "place", max_broadcast_rows=0)
    assert joined.columns == ["place", "id", "locality"] and joined.count() == 901


def test_replayed_batch_supersedes_earlier_attempt(spark):
    from trifold.streaming import changelog

    table = os.path.join(tempfile.mkdtemp(prefix="trifold-log-"), "counts")
    schema = "key string, n bigint"
    changelog.write_changes(spark.createDataFrame([("a", 1), ("b", 1)], schema), 0, table)
    changelog.write_changes(spark.createDataFrame([("a", 2)], schema), 1, table)
    # Batch 1 is replayed after a restart with the same input: a new attempt, same rows.
    changelog.write_changes(spark.createDataFrame([("a", 2)], schema), 1, table)
    # An attempt that was written but never recorded is ignored.
    spark.createDataFrame([("a", 99)], schema).write.parquet(os.path.join(table, "batch=2", "attempt=a0"))
    current = sorted(tuple(r) for r in changelog.read_current(spark, table, ["key"], schema).collect())
    assert current == [("a", 2), ("b", 1)]


def test_changelog_compaction_keeps_results(spark):
    t = Tables(spark, sf_dir("sf0.01"))
    scratch = tempfile.mkdtemp(prefix="trifold-stream-")
    source = os.path.join(scratch, "incoming")
    _stage(_split(t.photos, scratch, 5), source)
    state = os.path.join(scratch, "state")
    got = sq.locality_photo_counts(spark, source, t.places, state, max_files_per_trigger=1, compact_every=2)
    assert os.path.isdir(os.path.join(state, "locality_counts", "_snapshots"))
    want = ph.locality_photo_counts(t.photos, t.places)
    assert sorted(got.collect()) == sorted(want.collect())


def test_weekly_counts_take_late_readings_and_copies_once(spark):
    scratch = tempfile.mkdtemp(prefix="trifold-weeks-")
    source, state = os.path.join(scratch, "incoming"), os.path.join(scratch, "state")
    patients = spark.createDataFrame([("p", 50, "f", "", "leukemia leukemia flu", 1.0), ("q", 50, "f", "", "lymphoma", 1.0)], tables.PATIENTS)
    monday = datetime(2018, 1, 8)
    deliveries = [
        [(1, "p", 42, 2e6, monday), (2, "q", 42, 2e6, monday - timedelta(microseconds=1)), (3, "q", 42, 1_250_000.0, monday)],
        # A copy of the first reading, and one that comes late.
        [(1, "p", 42, 2e6, monday), (4, "q", 42, 2e6, datetime(2018, 1, 1)), (5, "q", 7, 2e6, monday)],
        [(2, "q", 42, 2e6, monday - timedelta(microseconds=1)), (6, "p ", 42, 2e6, monday)],
    ]
    for rows in deliveries:
        spark.createDataFrame(rows, tables.TIMED_READINGS).coalesce(1).write.mode("append").parquet(source)
        found = sq.weekly_cancer_type_counts(spark, source, patients, state, max_files_per_trigger=1).collect()
    assert sorted(map(tuple, found)) == [(date(2018, 1, 1), "lymphoma", 2), (date(2018, 1, 8), "leukemia", 2)]
