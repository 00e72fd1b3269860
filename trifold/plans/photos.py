"""Photo jobs: locality counts, top localities and their commonest tags.

Photos are the large table; the gazetteer (places) is far smaller. Every job
aggregates photos per ``place_id`` (or per place and tag) *before* joining
the gazetteer, so the join sees one row per place instead of one per photo,
and the hot place that holds a tenth of all photos is folded by map-side
partial aggregation instead of landing in one join task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trifold.functions.photos import (
    alphabet_bucket,
    clean_tags,
    four_digit_year,
    locality_key,
    locality_of,
    month_taken,
    tags_without_year,
    year_word,
)
from trifold.functions.text import non_empty_tokens
from trifold.operators.joins import broadcast_bounded, broadcast_if_small
from trifold.operators.ranking import positions, top_k, top_k_per_group
from trifold.operators.sketches import counters_for, frequent_values
from trifold.session import cut_lineage

TOP_LOCALITIES = 50
TOP_TAGS = 10
LATE_SECONDS = 30 * 24 * 3600


# ---------------------------------------------------------------- gazetteer


def resolve_locality(places: DataFrame) -> DataFrame:
    """The locality of every gazetteer record that has one: ``place_id, locality``."""
    return places.select(
        "place_id", locality_of(F.col("place_type"), F.col("place_name")).alias("locality")
    ).where(F.col("place_id").isNotNull() & F.col("locality").isNotNull())


def place_localities(places: DataFrame) -> DataFrame:
    """One row per place id that gets a locality: ``place_id, locality``.

    A place id with several gazetteer records takes the smallest locality in
    byte order among those its records give.
    """
    return resolve_locality(places).groupBy("place_id").agg(F.min("locality").alias("locality"))


def locate_photos(photos: DataFrame, localities: DataFrame) -> DataFrame:
    """Photos (or per-place aggregates) joined to their locality; unknown places drop out."""
    return photos.join(localities, "place_id")


def place_index(places: DataFrame) -> DataFrame:
    """Every gazetteer place id with its locality (or null) and smallest raw type."""
    return (
        places.where(F.col("place_id").isNotNull())
        .select(
            "place_id",
            "place_type",
            locality_of(F.col("place_type"), F.col("place_name")).alias("locality"),
        )
        .groupBy("place_id")
        .agg(F.min("locality").alias("locality"), F.min("place_type").alias("place_type"))
    )


def conflicting_place_ids(places: DataFrame) -> DataFrame:
    """Place ids whose gazetteer records disagree in name or type.

    Exact repeats alone do not qualify. Reports the record count, the number
    of distinct names and the locality the id resolves to.
    """
    per_id = places.where(F.col("place_id").isNotNull()).groupBy("place_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.countDistinct("place_name").alias("n_names"),
        F.countDistinct(F.struct("place_name", "place_type")).alias("n_versions"),
    )
    return (
        per_id.where(F.col("n_versions") > 1)
        .join(place_localities(places), "place_id", "left")
        .select("place_id", "n_records", "n_names", "locality")
    )


# ---------------------------------------------------------------- counts


def _per_place(photos: DataFrame, *keys: str, **aggs) -> DataFrame:
    """Photos aggregated per place id (and extra keys) before any join."""
    exprs = [v.alias(k) for k, v in aggs.items()] or [F.count(F.lit(1)).alias("n")]
    return photos.where(F.col("place_id").isNotNull()).groupBy("place_id", *keys).agg(*exprs)


def locality_photo_counts(photos: DataFrame, places: DataFrame) -> DataFrame:
    """Photo records per locality, neighbourhoods rolled into their locality.

    Counts per place id, joins the (much smaller) place-to-locality table,
    then sums per locality name, merging place ids that share a name.
    """
    return rollup_counts(photos, place_localities(places))


def rollup_counts(photos: DataFrame, localities: DataFrame) -> DataFrame:
    """Photo records per locality, given a ``place_id, locality`` table.

    Counts per place id, then sums per locality name, merging place ids that
    share a name.
    """
    return locate_photos(_per_place(photos), localities).groupBy("locality").agg(F.sum("n").alias("n"))


def top_localities(counts: DataFrame, k: int = TOP_LOCALITIES) -> DataFrame:
    """The ``k`` localities with most photos: ``rank, locality, n``.

    Ties are settled by locality in byte order.
    """
    ranked = top_k(counts, [F.desc("n"), F.asc("locality")], k)
    return ranked.select("rank", "locality", "n")


def distinct_photo_locality_counts(photos: DataFrame, places: DataFrame) -> DataFrame:
    """Per locality, distinct photo ids and photo records.

    Copies of a photo share their place id, so distinct photos per place sum
    to distinct photos per locality.
    """
    per_place = _per_place(
        photos,
        n=F.countDistinct("photo_id"),
        records=F.count(F.lit(1)),
    )
    return (
        per_place.join(place_localities(places), "place_id")
        .groupBy("locality")
        .agg(F.sum("n").alias("n"), F.sum("records").alias("records"))
    )


def locality_owner_counts(photos: DataFrame, places: DataFrame) -> DataFrame:
    """Per locality, photo records and distinct uploaders."""
    per_owner = _per_place(photos, "owner_id")
    return (
        per_owner.join(place_localities(places), "place_id")
        .groupBy("locality")
        .agg(F.sum("n").alias("n"), F.countDistinct("owner_id").alias("owners"))
    )


def locality_year_photo_counts(photos: DataFrame, places: DataFrame) -> DataFrame:
    """Photo records per locality and four-digit year taken (null year kept)."""
    per_year = _per_place(photos.withColumn("year", four_digit_year(F.col("date_taken"))), "year")
    return (
        per_year.join(place_localities(places), "place_id")
        .groupBy("locality", "year")
        .agg(F.sum("n").alias("n"))
    )


def locality_seasonality(photos: DataFrame, places: DataFrame) -> DataFrame:
    """Photo records per locality and calendar month taken, all years together (null month kept)."""
    per_month = _per_place(photos.withColumn("month", month_taken(F.col("date_taken"))), "month")
    return locate_photos(per_month, place_localities(places)).groupBy("locality", "month").agg(F.sum("n").alias("n"))


def top_localities_per_year(photos: DataFrame, places: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most photographed localities of each year taken."""
    counts = locality_year_photo_counts(photos, places).where(F.col("year").isNotNull())
    ranked = top_k_per_group(counts, ["year"], [F.desc("n"), F.asc("locality")], k)
    return ranked.select("year", "rank", "locality", "n")


def place_type_photo_counts(photos: DataFrame, places: DataFrame) -> DataFrame:
    """Photo records per raw place type; unknown or missing places under null."""
    per_place = photos.groupBy("place_id").agg(F.count(F.lit(1)).alias("n"))
    types = place_index(places).select("place_id", "place_type")
    return (
        per_place.join(types, "place_id", "left")
        .groupBy("place_type")
        .agg(
            F.sum("n").alias("n"),
            F.count(F.when(F.col("place_type").isNotNull(), F.col("place_id"))).alias("places"),
        )
    )


def orphan_photo_places(photos: DataFrame, places: DataFrame) -> DataFrame:
    """Place ids used by photos but absent from the gazetteer, with volume and upload span."""
    per_place = _per_place(
        photos,
        n=F.count(F.lit(1)),
        first_upload=F.min("uploaded_at"),
        last_upload=F.max("uploaded_at"),
    )
    known = places.select("place_id").where(F.col("place_id").isNotNull())
    return per_place.join(known, "place_id", "left_anti")


def late_photo_arrivals(photos: DataFrame, places: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Per locality, dated records, those uploaded over 30 days after being taken, and early ones.

    ``date_taken`` is dated only in the exact ``YYYY-MM-DD HH:MM:SS`` form of
    a real date-time, read in the same clock as ``uploaded_at``. Both are
    wall-clock times without a zone, so they are built and compared without
    the session time zone (no daylight-saving shifts).
    """
    exact = F.col("date_taken").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")

    def part(start: int, length: int):
        return F.substring("date_taken", start, length).cast("int")

    # make_timestamp turns second 60 into the next minute; a real time stops at 59.
    taken = F.when(
        exact & (part(18, 2) <= 59),
        F.call_function("try_make_timestamp_ntz", part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)),
    )
    after = F.col("uploaded_at") - F.col("taken")
    dated = photos.withColumn("taken", taken).where(F.col("taken").isNotNull())
    per_place = _per_place(
        dated,
        dated=F.count(F.lit(1)),
        late=F.count(F.when(after > F.expr(f"INTERVAL {int(late_seconds)} SECONDS"), 1)),
        early=F.count(F.when(F.col("uploaded_at") < F.col("taken"), 1)),
    )
    return (
        per_place.join(place_localities(places), "place_id")
        .groupBy("locality")
        .agg(F.sum("dated").alias("dated"), F.sum("late").alias("late"), F.sum("early").alias("early"))
    )


def duplicate_photo_records(photos: DataFrame) -> DataFrame:
    """Photo ids delivered more than once, and whether all copies are identical.

    Only the records of ids counted more than once are compared.
    Distinct-counting whole records dedups copies map-side, so even a photo
    delivered millions of times never gathers its copies in one task.
    """
    record = F.struct(*[F.col(c) for c in photos.columns])
    repeated = photos.groupBy("photo_id").count().where(F.col("count") > 1).select("photo_id")
    return (
        photos.join(repeated, "photo_id", "left_semi")
        .groupBy("photo_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct(record).alias("versions"))
        .select("photo_id", "copies", (F.col("versions") == 1).alias("identical"))
    )


def photo_quarantine(photos: DataFrame, places: DataFrame) -> DataFrame:
    """Photo records the photo jobs cannot fully use, each with its first reason.

    ``missing_place``, ``unknown_place``, ``no_locality`` (the record is not
    counted) or ``bad_date`` (counted, but gives no tags).
    """
    index = place_index(places).select("place_id", F.lit(True).alias("known"), "locality")
    joined = photos.join(index, "place_id", "left")
    reason = (
        F.when(F.col("place_id").isNull(), "missing_place")
        .when(F.col("known").isNull(), "unknown_place")
        .when(F.col("locality").isNull(), "no_locality")
        .when(year_word(F.col("date_taken")).isNull(), "bad_date")
    )
    return (
        joined.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("photo_id", "place_id", "date_taken", "reason")
    )


def usable_photos(photos: DataFrame, places: DataFrame) -> DataFrame:
    """Photo records that pass every check of :func:`photo_quarantine`, with their locality."""
    return photos.join(place_localities(places), "place_id").where(year_word(F.col("date_taken")).isNotNull())


def locality_alphabet_buckets(counts: DataFrame) -> DataFrame:
    """Locality counts in five alphabetic output buckets with their position.

    Positions are numbered by ranges of (bucket, locality), so a bucket that
    holds most localities is still numbered by many tasks.
    """
    bucketed = counts.withColumn("bucket", alphabet_bucket(F.col("locality")))
    return positions(bucketed, ["bucket"], ["locality"]).select("bucket", "pos", "locality", "n")


# ---------------------------------------------------------------- tags


def drop_year_tag(photos: DataFrame) -> DataFrame:
    """Replace ``tags`` by the text with the photo's own year word removed.

    Rows whose ``date_taken`` has fewer than four characters get null tags:
    they still count as photos but give no tag.
    """
    return photos.withColumn("tags", tags_without_year(F.col("tags"), F.col("date_taken")))


def explode_tags(photos: DataFrame, keep: list[str] | tuple[str, ...] = ("place_id",)) -> DataFrame:
    """One row per tag token (``keep`` columns and ``tag``): lower-cased, split on white space.

    Empty tokens are dropped and repeats kept. Apply :func:`drop_year_tag`
    first to get the cleaned tags the reports count.
    """
    return photos.select(*keep, F.explode(non_empty_tokens(F.lower(F.col("tags")))).alias("tag"))


def cleaned_tags(photos: DataFrame, keep: list[str] | tuple[str, ...] = ("place_id",)) -> DataFrame:
    """One row per cleaned tag of each photo: own year removed, then tokenized."""
    return explode_tags(drop_year_tag(photos), keep)


def drop_place_tags(tagged: DataFrame) -> DataFrame:
    """Drop tags that are a substring of the letters-and-digits form of their locality."""
    return tagged.where(F.instr(locality_key(F.col("locality")), F.col("tag")) == 0)


def tag_frequencies(tagged: DataFrame, keys: list[str] | tuple[str, ...] = ("locality",), weight: str | None = None) -> DataFrame:
    """Tag occurrences per key (repeats counted), or the sum of ``weight`` when given."""
    agg = F.sum(weight) if weight else F.count(F.lit(1))
    return tagged.groupBy(*keys, "tag").agg(agg.alias("n"))


def ranked_tag_list(tag_counts: DataFrame, k: int = TOP_TAGS) -> DataFrame:
    """Each locality's ``k`` commonest tags as an ordered ``array<struct<tag, n>>``.

    ``row_number() <= k`` keeps at most k rows per locality before they are
    gathered, so each list is bounded by k.
    """
    best = top_k_per_group(tag_counts, ["locality"], [F.desc("n"), F.asc("tag")], k, "tag_rank")
    lists = best.groupBy("locality").agg(F.array_sort(F.collect_list(F.struct("tag_rank", "tag", "n"))).alias("ranked"))
    return lists.select(
        "locality",
        F.transform("ranked", lambda r: F.struct(r["tag"].alias("tag"), r["n"].alias("n"))).alias("top_tags"),
    )


def restrict_to_top(localities: DataFrame, top: DataFrame) -> DataFrame:
    """Places whose locality is in the ranked list (a broadcast semi-join on the name)."""
    return localities.join(broadcast_bounded(top.select("locality")), "locality", "left_semi")


def attach_top_tags(top: DataFrame, lists: DataFrame) -> DataFrame:
    """Every ranked locality with its tag list; null when it has none."""
    return top.join(broadcast_bounded(lists), "locality", "left").select("rank", "locality", "n", "top_tags")


def photo_tag_tokens(photos: DataFrame) -> DataFrame:
    """One row per cleaned tag occurrence: ``photo_id, place_id, pos, tag``."""
    tokens = photos.select(
        "photo_id", "place_id", clean_tags(F.col("tags"), F.col("date_taken")).alias("tokens")
    )
    return tokens.select(
        "photo_id", "place_id", F.posexplode("tokens").alias("pos", "tag")
    ).select("photo_id", "place_id", (F.col("pos") + 1).cast("int").alias("pos"), "tag")


def _tag_counts_per_place(photos: DataFrame) -> DataFrame:
    return tag_frequencies(cleaned_tags(photos.where(F.col("place_id").isNotNull())), ["place_id"])


def locality_tag_counts(photos: DataFrame, places: DataFrame) -> DataFrame:
    """Occurrences of each cleaned tag per locality, locality words removed.

    Tokens are counted per (place, tag) first; only those partial counts are
    joined to the gazetteer and summed per (locality, tag).
    """
    per_place = _tag_counts_per_place(photos)
    located = drop_place_tags(per_place.join(place_localities(places), "place_id"))
    return tag_frequencies(located, ["locality"], weight="n")


def top_tags_per_locality(tag_counts: DataFrame, k: int = TOP_TAGS) -> DataFrame:
    """The ``k`` commonest tags of every locality, ties by tag in byte order."""
    ranked = top_k_per_group(tag_counts, ["locality"], [F.desc("n"), F.asc("tag")], k)
    return ranked.select("locality", "rank", "tag", "n")


def global_tag_counts(photos: DataFrame) -> DataFrame:
    """Every cleaned tag over all photos: occurrences and distinct photos."""
    return cleaned_tags(photos, ["photo_id"]).groupBy("tag").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("photo_id").alias("photos")
    )


def top_locality_tags(
    photos: DataFrame,
    places: DataFrame,
    top: DataFrame | None = None,
    k: int = TOP_LOCALITIES,
    tags_k: int = TOP_TAGS,
) -> DataFrame:
    """The top localities with their count and ``tags_k`` commonest tags.

    ``top`` is a ranked list (``rank, locality, n``), for instance read back
    from the text that :func:`top_localities` writes; by default it is
    computed in the same run. Only photos of places credited to a listed
    locality are tokenized. Every listed locality is kept, with null
    ``top_tags`` when no tag survives.
    """
    localities = place_localities(places)
    if top is None:
        top = top_localities(rollup_counts(photos, localities), k)
    # The ranked list (k rows) and the places credited to it are computed
    # once and saved to the checkpoint folder; both are read twice below.
    top = top.select("rank", "locality", "n").transform(cut_lineage)
    top_places = broadcast_if_small(restrict_to_top(localities, top).transform(cut_lineage))
    wanted = photos.join(top_places.select("place_id"), "place_id", "left_semi")
    located = drop_place_tags(_tag_counts_per_place(wanted).join(top_places, "place_id"))
    return attach_top_tags(top, ranked_tag_list(tag_frequencies(located, ["locality"], weight="n"), tags_k))


# ---------------------------------------------------------------- text lines


def tag_report_lines(report: DataFrame) -> DataFrame:
    """Render the tag report as text: ``locality⇥n⇥(tag:n) (tag:n) ``.

    A locality without tags gives only ``locality⇥n``.
    """
    tags = F.array_join(
        F.transform(
            "top_tags",
            lambda t: F.concat(F.lit("("), t["tag"], F.lit(":"), t["n"].cast("string"), F.lit(") ")),
        ),
        "",
    )
    line = F.concat_ws("\t", F.col("locality"), F.col("n").cast("string"), tags)
    return report.select("rank", line.alias("line"))


# ---------------------------------------------------------------- estimates


def approx_top_localities(
    photos: DataFrame, places: DataFrame, k: int = TOP_LOCALITIES, relative_error: float = 0.0005
) -> DataFrame:
    """The ``k`` most photographed localities from a frequent-items sketch.

    The sketch has a fixed number of counters whatever the number of
    localities; every estimate is within ``relative_error`` times the number
    of credited photos of the true count.
    """
    located = locate_photos(photos.select("place_id"), broadcast_if_small(place_localities(places)))
    est = frequent_values(located, "locality", counters_for(relative_error))
    return top_k(est, [F.desc("est"), F.asc("locality")], k).select("rank", "locality", "est")


def approx_locality_tag_counts(
    photos: DataFrame, places: DataFrame, relative_error: float = 0.001, report_share: float = 0.0075
) -> DataFrame:
    """Each locality's frequent cleaned tags with estimated counts.

    Every estimate is within ``relative_error`` times the locality's tag
    occurrences of the true count; a tag is reported when its estimate
    reaches ``report_share`` of them.
    """
    localities = broadcast_if_small(place_localities(places))
    tokens = drop_place_tags(cleaned_tags(locate_photos(photos, localities), ["locality"]))
    est = frequent_values(tokens, "tag", counters_for(relative_error), ["locality"], most=math.ceil(1 / (report_share - relative_error)))
    return est.where(F.col("est").cast("double") >= F.lit(report_share) * F.col("total").cast("double")).select(
        "locality", "tag", "est"
    )


# ---------------------------------------------------------------- further reports


def locality_monthly_uploads(photos: DataFrame, places: DataFrame) -> DataFrame:
    """Photo records per locality and calendar month of upload (``yyyy-MM``).

    The month is cut from the zone-less upload time's text form, so the
    session time zone never shifts it.
    """
    month = F.substring(F.col("uploaded_at").cast("string"), 1, 7)
    per_month = _per_place(photos.withColumn("month", month), "month")
    return locate_photos(per_month, place_localities(places)).groupBy("locality", "month").agg(F.sum("n").alias("n"))


def locality_top_owners(photos: DataFrame, places: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` uploaders with most photo records in each locality (ties by owner id)."""
    per_owner = locate_photos(_per_place(photos, "owner_id"), place_localities(places))
    counts = per_owner.groupBy("locality", "owner_id").agg(F.sum("n").alias("n"))
    ranked = top_k_per_group(counts, ["locality"], [F.desc("n"), F.asc("owner_id")], k)
    return ranked.select("locality", "rank", "owner_id", "n")


def locality_tag_trends(photos: DataFrame, places: DataFrame, k: int = TOP_TAGS) -> DataFrame:
    """Per locality and four-digit year taken, the ``k`` commonest cleaned tags.

    Tags are cleaned as in :func:`locality_tag_counts`; photos without a
    four-digit year are left out. Counted per (place, year, tag) before the
    gazetteer join.
    """
    dated = photos.where(F.col("place_id").isNotNull()).withColumn("year", four_digit_year(F.col("date_taken")))
    per_place = tag_frequencies(cleaned_tags(dated.where(F.col("year").isNotNull()), ["place_id", "year"]), ["place_id", "year"])
    located = drop_place_tags(locate_photos(per_place, place_localities(places)))
    counts = tag_frequencies(located, ["locality", "year"], weight="n")
    ranked = top_k_per_group(counts, ["locality", "year"], [F.desc("n"), F.asc("tag")], k)
    return ranked.select("locality", "year", "rank", "tag", "n")


def owner_locality_spread(photos: DataFrame, places: DataFrame) -> DataFrame:
    """Per uploader: photo records credited to a locality, distinct localities and distinct years taken."""
    keyed = photos.withColumn("year", four_digit_year(F.col("date_taken")))
    per_place = locate_photos(_per_place(keyed, "owner_id", "year"), place_localities(places))
    return per_place.groupBy("owner_id").agg(
        F.sum("n").alias("n"),
        F.countDistinct("locality").alias("localities"),
        F.countDistinct("year").alias("years"),
    )
