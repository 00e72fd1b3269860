"""Photographers' movements: flows between localities, travel hubs, and places for photos without one.

The jobs look at an uploader's photos in order of time, at most a day apart.
Photos are therefore grouped by uploader and calendar day, and each day also
gets the nearest photo of the day next to it. So the busiest uploader's photos
are spread over as many groups as there are days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trifold.functions.photos import seconds_taken
from trifold.plans.photos import place_localities
from trifold.session import cut_lineage

DAY = 24 * 3600
# Steps of the traveller between two looks at how much still changes.
STEPS_AT_ONCE = 8


def dated_photos(photos: DataFrame) -> DataFrame:
    """Each photo with a time taken, once: ``photo_id, owner_id, place_id, taken, day``."""
    taken = photos.select("photo_id", "owner_id", "place_id", seconds_taken(F.col("date_taken")).alias("taken"))
    return taken.where(F.col("taken").isNotNull()).distinct().withColumn("day", F.floor(F.col("taken") / DAY))


def locality_travel_flows(photos: DataFrame, places: DataFrame) -> DataFrame:
    """Moves between localities: ``from_locality, to_locality, moves, owners``.

    A move is two successive photos of one uploader in different localities,
    taken at most 24 hours apart.
    """
    located = dated_photos(photos).join(place_localities(places), "place_id")
    shots = located.select("owner_id", "day", F.struct("taken", "photo_id", "locality").alias("shot"))
    evenings = shots.groupBy("owner_id", "day").agg(F.max("shot").alias("shot"))
    carried = evenings.select("owner_id", (F.col("day") + 1).alias("day"), "shot")
    order = Window.partitionBy("owner_id", "day").orderBy("shot")
    steps = shots.unionByName(carried).withColumn("before", F.lag("shot").over(order))
    moves = steps.where(
        (F.col("before.locality") != F.col("shot.locality")) & (F.col("shot.taken") - F.col("before.taken") <= DAY)
    )
    per_owner = moves.groupBy(
        F.col("before.locality").alias("from_locality"), F.col("shot.locality").alias("to_locality"), "owner_id"
    ).agg(F.count("*").alias("n"))
    return per_owner.groupBy("from_locality", "to_locality").agg(F.sum("n").alias("moves"), F.count("*").alias("owners"))


def traveller_hubs(photos: DataFrame, places: DataFrame, follow: float = 0.85, relative_error: float = 0.0005) -> DataFrame:
    """Localities as travel hubs: ``locality, moves_in, moves_out, score``.

    The score is the share of time that an endless traveller spends at the
    locality. At each step they follow one of the moves that leave it, each
    as likely, with the chance ``follow``; otherwise, and where no move leaves,
    they jump to any locality. Scores start from the share of moves that arrive
    and are improved step by step. Changes fade by the factor ``follow`` or
    more with each step; the steps end when no locality's further changes
    would add up to ``relative_error`` of its score at that rate.
    """
    flows = cut_lineage(locality_travel_flows(photos, places).select("from_locality", "to_locality", "moves"))
    ends = flows.select(F.col("from_locality").alias("locality"), F.lit(0).alias("came"), F.col("moves").alias("went")).union(
        flows.select("to_locality", "moves", F.lit(0))
    )
    hubs = cut_lineage(ends.groupBy("locality").agg(F.sum("came").alias("moves_in"), F.sum("went").alias("moves_out")))
    n = hubs.count()
    if not n:
        return hubs.withColumn("score", F.lit(None).cast("double"))
    shares = cut_lineage(
        flows.join(hubs, F.col("from_locality") == F.col("locality"))
        .select("from_locality", "to_locality", (F.col("moves") / F.col("moves_out")).alias("share"))
    )
    moves = hubs.agg(F.sum("moves_in")).first()[0]
    scores = hubs.select("*", (F.lit((1 - follow) / n) + F.col("moves_in") * follow / moves).alias("score"))
    change = 1.0
    while change * follow / (1 - follow) > relative_error:
        for _ in range(STEPS_AT_ONCE):
            scores = _step(scores, shares, follow, n)
        # Spark sees the steps as one job; the last one's change is saved with the scores.
        scores = cut_lineage(scores)
        change = scores.agg(F.max(F.abs(F.col("score") - F.col("last")) / F.col("score"))).first()[0]
    total = scores.agg(F.sum("score")).first()[0]
    return scores.select("locality", "moves_in", "moves_out", (F.col("score") / total).alias("score"))


def _step(scores: DataFrame, shares: DataFrame, follow: float, n: int) -> DataFrame:
    """Where travellers are after one more step, with the score they had as ``last``.

    Jumps from localities that no move leaves bring every locality the same,
    which only scales all scores; it is put back when they are made to sum to 1.
    """
    arrived = (
        shares.join(scores.select(F.col("locality").alias("from_locality"), "score"), "from_locality")
        .groupBy(F.col("to_locality").alias("locality")).agg(F.sum(F.col("score") * F.col("share")).alias("arrived"))
    )
    return scores.join(arrived, "locality", "left").select(
        "locality", "moves_in", "moves_out", F.col("score").alias("last"),
        (F.lit((1 - follow) / n) + F.lit(follow) * F.coalesce("arrived", F.lit(0.0))).alias("score"),
    )


def unplaced_photo_localities(photos: DataFrame, places: DataFrame) -> DataFrame:
    """Localities for photos without one: ``photo_id, locality, source_photo_id, gap_seconds``.

    The locality is that of the same uploader's nearest photo in time, at most
    24 hours away; ties go to the earlier photo, then to the smaller id.
    """
    shots = dated_photos(photos).join(place_localities(places), "place_id", "left")
    placed = shots.where(F.col("locality").isNotNull())
    # Ordered so that the latest photo, and of several the smallest id, is the largest.
    late = F.struct("taken", (-F.col("photo_id")).alias("reverse_id"), "photo_id", "locality")
    early = F.struct("taken", "photo_id", "locality")
    ends = placed.groupBy("owner_id", "day").agg(F.max(late).alias("last"), F.min(early).alias("first"))
    neighbours = [
        ends.select("owner_id", (F.col("day") + shift).alias("day"), f"{end}.taken", f"{end}.photo_id", f"{end}.locality")
        for end, shift in (("last", 1), ("first", -1))
    ]
    columns = ["owner_id", "day", "taken", "photo_id", "locality"]
    together = shots.select(*columns).unionByName(neighbours[0]).unionByName(neighbours[1])
    has_place = F.col("locality").isNotNull()
    group = Window.partitionBy("owner_id", "day")
    so_far = (Window.unboundedPreceding, Window.currentRow)
    before = F.max(F.when(has_place, late)).over(group.orderBy("taken").rangeBetween(*so_far))
    after = F.min(F.when(has_place, early)).over(group.orderBy(F.desc("taken")).rangeBetween(*so_far))

    def source(side: str):
        gap = F.abs(F.col("taken") - F.col(f"{side}.taken")).alias("gap")
        found = F.struct(gap, F.col(f"{side}.taken"), F.col(f"{side}.photo_id"), F.col(f"{side}.locality"))
        return F.when(F.col(side).isNotNull(), found)

    nearest = together.withColumn("before", before).withColumn("after", after).where(~has_place)
    return (
        nearest.select("photo_id", F.least(source("before"), source("after")).alias("source"))
        .where(F.col("source.gap") <= DAY)
        .select(
            "photo_id", "source.locality", F.col("source.photo_id").alias("source_photo_id"), F.col("source.gap").alias("gap_seconds")
        )
    )
