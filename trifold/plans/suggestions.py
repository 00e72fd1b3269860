"""Suggestions from what occurs together: related tags, and localities an uploader may like."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trifold.functions.photos import clean_tags
from trifold.operators.ranking import top_k_per_group
from trifold.operators.similarity import similar_items
from trifold.operators.unseen import nearest_unseen
from trifold.plans.photos import place_localities
from trifold.session import cut_lineage


def related_tags(photos: DataFrame, min_photos: int = 5, k: int = 10) -> DataFrame:
    """The ``k`` tags most closely tied to each tag: ``tag, rank, related, photos, strength``.

    Tags are cleaned as for the tag reports. The strength is the number of
    photos with both tags divided by the number with at least one; ties go to
    the smaller tag. Tags on fewer than ``min_photos`` photos are left out.
    Records that share a photo id are one photo.
    """
    # Unlike explode, explode_outer adds no filter that would clean the tags a second time.
    tagged = photos.select("photo_id", F.explode_outer(clean_tags(F.col("tags"), F.col("date_taken"))).alias("tag"))
    pairs = similar_items(tagged, "photo_id", "tag", k, min_photos)
    return top_k_per_group(pairs, ["item"], [F.desc("similarity"), F.asc("other")], k).select(
        F.col("item").alias("tag"), "rank", F.col("other").alias("related"), F.col("shared").alias("photos"),
        F.col("similarity").alias("strength"),
    )


def locality_recommendations(photos: DataFrame, places: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best new localities for each uploader: ``owner_id, rank, locality, score, because``.

    Two localities are as similar as the number of uploaders who visited both
    divided by the number who visited at least one. A new locality scores its
    highest similarity to one the uploader has visited, named in ``because``;
    ties go to the smaller name.
    """
    been = photos.select("owner_id", "place_id").distinct().join(place_localities(places), "place_id")
    visits = cut_lineage(been.select("owner_id", "locality").distinct())
    return nearest_unseen(visits, "owner_id", "locality", k)
