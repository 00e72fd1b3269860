"""Frequent itemsets, rule splits and association rules as DataFrame jobs.

Mining is level-wise (Apriori) on a vertical layout: baskets are numbered, and
every frequent set has a bitmap of the baskets that hold it, cut into chunks
of 32,768 baskets. Only the first level reads the baskets.

* Level 1 explodes the baskets once and collects each item's bitmap.
* Level k joins the frequent (k-1)-sets on each k-2 items they may share (an
  equi-join of the small frequent table with itself), and drops every union
  with an infrequent subset. A candidate's bitmap is the intersection of two
  of its subsets' bitmaps; its support is the number of bits left.

No row ever holds a whole basket, and a set's bitmap takes one bit a basket
instead of a copy of the basket. The candidate table has at most
``|F(k-1)|^2`` rows, a bound that depends on basket widths and the support
threshold, not on the number of baskets; it is broadcast only after its size
is checked.

All supports are absolute basket counts, compared with ``min_support * N``
in double precision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trifold.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from trifold.session import cut_lineage

# Bits of a split number that one step adds.
SPLIT_BITS = 12


def check_support(min_support: float) -> float:
    if not (0 < float(min_support) <= 1):
        raise ValueError(f"min_support must be in (0, 1], got {min_support}")
    return float(min_support)


def check_confidence(min_confidence: float) -> float:
    if not (0 <= float(min_confidence) <= 1):
        raise ValueError(f"min_confidence must be in [0, 1], got {min_confidence}")
    return float(min_confidence)


def _meets(support: Column, n_baskets: Column, min_support: float) -> Column:
    return support.cast("double") >= F.lit(float(min_support)) * n_baskets.cast("double")


def basket_totals(baskets: DataFrame, group_cols: list[str]) -> DataFrame:
    return baskets.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n_baskets"))


def _with_totals(df: DataFrame, totals: DataFrame | int, group_cols: list[str]) -> DataFrame:
    if isinstance(totals, int):
        return df.withColumn("n_baskets", F.lit(totals).cast("long"))
    return df.join(broadcast_if_small(totals), group_cols)


def frequent_items(
    baskets: DataFrame,
    min_support: float,
    group_cols: list[str] | tuple[str, ...] = (),
    items: str = "items",
    totals: DataFrame | int | None = None,
) -> DataFrame:
    """Items held by at least ``min_support`` of the (non-empty) baskets.

    Returns ``group_cols..., item, support, n_baskets``. ``totals`` (the
    number of baskets, or a table of it per group) is counted when not given.
    """
    min_support = check_support(min_support)
    g = list(group_cols)
    present = baskets.where(F.size(items) > 0)
    if totals is None:
        totals = basket_totals(present, g) if g else present.count()
    counts = (
        present.select(*g, F.explode(F.array_distinct(F.col(items))).alias("item"))
        .groupBy(*g, "item")
        .agg(F.count(F.lit(1)).alias("support"))
    )
    return _with_totals(counts, totals, g).where(_meets(F.col("support"), F.col("n_baskets"), min_support))


def candidate_itemsets(frequent: DataFrame, k: int, group_cols: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Distinct unions of size ``k`` of two frequent (k-1)-sets: ``group_cols..., items (sorted)``."""
    return _unions(frequent, k, list(group_cols)).drop("pairs")


def _unions(frequent: DataFrame, k: int, g: list[str]) -> DataFrame:
    """Each candidate of size ``k`` with the number of pairs of frequent sets that unite to it.

    Two sets of k-1 items have a union of k items when they share k-2, so
    every set enters the join once for each item it can do without, keyed by
    the others: an equi-join, never a cross join of the whole table.
    """
    sets = frequent.select(*g, F.array_sort("items").alias("items"))
    parts = sets.select(*g, "items", F.explode("items").alias("own")).select(
        *g, F.array_remove("items", F.col("own")).alias("shared"), "own"
    )
    others = parts.withColumnRenamed("own", "other")
    united = parts.join(others, [*g, "shared"]).where(F.col("own") < F.col("other"))
    items = F.array_sort(F.concat("shared", F.array("own", "other")))
    return united.groupBy(*g, items.alias("items")).agg(F.count(F.lit(1)).alias("pairs"))


def union_levels(*levels: DataFrame) -> DataFrame:
    """Bag union of the frequent sets of each size."""
    result = levels[0]
    for extra in levels[1:]:
        result = result.unionByName(extra)
    return result


def frequent_itemsets(
    baskets: DataFrame,
    min_support: float,
    max_size: int | None = None,
    group_cols: list[str] | tuple[str, ...] = (),
    items: str = "items",
) -> DataFrame:
    """Every frequent itemset of size 1..``max_size`` (no limit when None).

    ``baskets`` holds one row per basket with an array column ``items`` of
    distinct items (and optional grouping columns, mined independently).
    Returns ``group_cols..., items (sorted), size, support``. The search stops
    after the first level with no frequent set.
    """
    min_support = check_support(min_support)
    if max_size is not None and max_size < 1:
        raise ValueError(f"max_size must be at least 1, got {max_size}")
    g = list(group_cols)
    # Saved once to the checkpoint folder, so that every basket keeps its number.
    basket_rows = (
        baskets.select(*g, F.array_distinct(F.col(items)).alias("basket"))
        .where(F.size("basket") > 0)
        .withColumn("number", F.monotonically_increasing_id())
        .transform(cut_lineage)
    )
    if g:
        totals: DataFrame | int = basket_totals(basket_rows, g).transform(cut_lineage)
    else:
        totals = basket_rows.count()

    level = (
        frequent_items(basket_rows, min_support, g, "basket", totals)
        .select(*g, F.array("item").alias("items"), "support")
        .transform(cut_lineage)
    )
    levels = [level]
    # Levels and candidates are saved to the checkpoint folder, so counting
    # them reads small files; each count serves both the stop test and the
    # broadcast size check.
    k, found = 1, level.count()
    bitmaps = None
    while found and (max_size is None or k < max_size):
        k += 1
        # A candidate unites each pair of its k subsets when all of them are frequent.
        candidates = cut_lineage(_unions(level, k, g).where(F.col("pairs") == k * (k - 1) // 2).drop("pairs"))
        n_candidates = candidates.count()
        if not n_candidates:
            break
        if bitmaps is None:
            bitmaps = item_bitmaps(basket_rows, _sized(level, found), g)
        narrowed = intersected(bitmaps, candidates, n_candidates, g)
        if k != max_size:
            narrowed.persist()
        supports = narrowed.groupBy(*g, "items").agg(F.sum(F.bitmap_count("baskets")).alias("support"))
        level = (
            _with_totals(supports, totals, g)
            .where(_meets(F.col("support"), F.col("n_baskets"), min_support))
            .select(*g, "items", "support")
            .transform(cut_lineage)
        )
        found = level.count()
        if found:
            levels.append(level)
        bitmaps.unpersist()
        bitmaps = narrowed
    if bitmaps is not None:
        bitmaps.unpersist()
    return union_levels(*levels).select(*g, "items", F.size("items").cast("int").alias("size"), "support")


def _sized(sets: DataFrame, n: int) -> DataFrame:
    return F.broadcast(sets) if n <= DEFAULT_BROADCAST_ROWS else sets


def item_bitmaps(baskets: DataFrame, frequent: DataFrame, g: list[str]) -> DataFrame:
    """``g..., items, chunk, baskets``: for each frequent item, bitmaps of the numbers of the baskets that hold it."""
    held = baskets.select(*g, "number", F.explode("basket").alias("item")).select(*g, "number", F.array("item").alias("items"))
    return (
        held.join(frequent.select(*g, "items"), [*g, "items"], "left_semi")
        .groupBy(*g, "items", F.bitmap_bucket_number("number").alias("chunk"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("baskets"))
    )


def intersected(bitmaps: DataFrame, candidates: DataFrame, n_candidates: int, g: list[str]) -> DataFrame:
    """Each candidate's bitmaps, where two of its subsets both have one."""
    size = F.size("items")
    subsets = F.array(F.slice("items", F.lit(1), size - 1), F.concat(F.slice("items", F.lit(1), size - 2), F.slice("items", size, F.lit(1))))
    halves = candidates.select(*g, F.col("items").alias("candidate"), F.explode(subsets).alias("items"))
    return (
        bitmaps.join(_sized(halves, 2 * n_candidates), [*g, "items"])
        .groupBy(*g, F.col("candidate").alias("items"), "chunk")
        .agg(F.bitmap_and_agg("baskets").alias("baskets"), F.count(F.lit(1)).alias("subsets"))
        .where(F.col("subsets") == 2).drop("subsets")
    )


def rule_splits(sets: DataFrame, items: str = "items", carry: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Every split of each set into a non-empty antecedent and consequent.

    A set of m distinct items gives 2^m - 2 rows; item i goes to the
    antecedent when bit i of the split number is set. Both sides keep the
    set's item order. ``carry`` columns are passed through.
    """
    distinct = sets.select(*[c for c in carry if c != items], F.array_sort(F.array_distinct(F.col(items))).alias("whole"))
    carry = [c for c in carry if c != items]
    sized = distinct.where(F.size("whole") >= 2)
    longest = sized.agg(F.max(F.size("whole"))).first()[0] or 0
    exploded = sized.withColumn("bits", F.array().cast("array<bigint>"))
    # The split number is built from its highest bits down, so no row ever holds more than a few thousand numbers.
    for low in reversed(range(0, longest, SPLIT_BITS)):
        values = F.expr(f"sequence(0L, shiftleft(1L, least(greatest(size(whole) - {low}, 0), {SPLIT_BITS})) - 1L)")
        exploded = exploded.withColumn("part", F.explode(values)).withColumn("bits", F.concat(F.array("part"), "bits"))
        if low:
            exploded = exploded.repartition(int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions")), "whole", "bits")
    chosen = f"(shiftright(bits[int(i div {SPLIT_BITS})], i % {SPLIT_BITS}) & 1)"
    splits = exploded.select(
        *carry,
        F.expr(f"filter(whole, (x, i) -> {chosen} = 1)").alias("antecedent"),
        F.expr(f"filter(whole, (x, i) -> {chosen} = 0)").alias("consequent"),
    )
    return splits.where((F.size("antecedent") > 0) & (F.size("consequent") > 0))


def association_rules(
    itemsets: DataFrame,
    min_confidence: float,
    group_cols: list[str] | tuple[str, ...] = (),
    items: str = "items",
    support: str = "support",
) -> DataFrame:
    """Rules ``A -> S minus A`` with ``support(S) / support(A) >= min_confidence``.

    ``itemsets`` holds sets with supports. The antecedent's support is found
    by an equi-join on the sorted item array; a rule whose antecedent is not
    in the table, or has support 0, is not formed.
    """
    g = list(group_cols)
    sets = itemsets.select(*g, F.array_sort(F.array_distinct(F.col(items))).alias("items"), F.col(support).alias("support"))
    splits = rule_splits(sets, "items", carry=[*g, "support"])
    return score_rules(splits, sets, min_confidence, g)


def score_rules(
    splits: DataFrame,
    itemsets: DataFrame,
    min_confidence: float,
    group_cols: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Attach each antecedent's support and keep confident rules.

    ``splits`` has ``antecedent, consequent, support`` (the whole set's
    support); ``itemsets`` has ``items, support``. The antecedent is found by
    an equi-join on the sorted item array; a missing antecedent, or one with
    support 0, gives no rule. Confidence is ``support(S) / support(A)`` in
    double precision.
    """
    min_confidence = check_confidence(min_confidence)
    g = list(group_cols)
    antecedents = itemsets.select(
        *g,
        F.array_sort(F.array_distinct(F.col("items"))).alias("antecedent"),
        F.col("support").alias("antecedent_support"),
    )
    confidence = F.try_divide(F.col("support").cast("double"), F.col("antecedent_support").cast("double"))
    return (
        splits.join(antecedents, [*g, "antecedent"])
        .withColumn("confidence", confidence)
        .where(F.col("confidence") >= F.lit(min_confidence))
        .select(*g, "antecedent", "consequent", "support", "confidence")
    )


def containment_support(baskets: DataFrame, sets: DataFrame, basket_key: str, weight: str, items: str = "items") -> DataFrame:
    """Count, for each set, the baskets that contain all of its items.

    ``baskets`` has a unique ``basket_key``, an ``items`` array and a
    ``weight`` (how many baskets the row stands for); ``sets`` has a unique
    ``set_id`` and an ``items`` array. Basket items are joined to set items on
    the item (an inverted-list join), and a basket holds a set when it
    matches all of the set's items. Returns ``set_id, support`` for sets held
    by at least one basket.
    """
    set_items = sets.select("set_id", F.explode(F.array_distinct(F.col(items))).alias("item"))
    set_sizes = sets.select("set_id", F.size(F.array_distinct(F.col(items))).alias("set_size"))
    basket_items = baskets.select(basket_key, weight, F.explode(F.array_distinct(F.col(items))).alias("item"))
    hits = (
        basket_items.join(broadcast_if_small(set_items), "item")
        .groupBy("set_id", basket_key)
        .agg(F.count(F.lit(1)).alias("matched"), F.first(weight).alias("w"))
    )
    return (
        hits.join(broadcast_if_small(set_sizes), "set_id")
        .where(F.col("matched") == F.col("set_size"))
        .groupBy("set_id")
        .agg(F.sum("w").alias("support"))
    )
