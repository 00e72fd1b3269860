"""How much items have in common, judged by the groups that hold them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trifold.llm.workers import map_batches
from trifold.operators.joins import broadcast_if_small
from trifold.operators.ranking import positions
from trifold.session import cut_lineage

# Items of one set whose pairs are formed by one task, on average.
HEADS = 200
# Items are dealt into so many parts at least, and so many that a part has no more pairs than this on average.
PARTS, PAIRS = 48, 40_000_000
# Array elements that a task works on at once.
AT_ONCE = 2_000_000


def similar_items(members: DataFrame, group: str, item: str, k: int | None = None, least: int = 1) -> DataFrame:
    """Items that share a group: ``item, other, shared, similarity``, every pair in both directions.

    ``members`` holds one row for each item of each group; repeated rows and null
    items change nothing. The similarity is the number of groups that hold both
    items divided by the number that hold at least one. Items that fewer than
    ``least`` groups hold are left out. With ``k``, so may be pairs that are not
    among the ``k`` most similar of their item, whatever order equal ones have.

    Groups with the same items are counted together, so copies of a set cost
    no more than one. Each task counts the pairs of its own items with more
    frequent ones, for which it gets only that much of every set: no pair is
    shuffled before it is counted, and the most frequent items need the least.
    """
    # An item has no more groups than rows, so most of the rare ones go before anything is grouped.
    items = members.where(F.col(item).isNotNull()).groupBy(item).agg((-F.count("*")).alias("order")).where(F.col("order") <= -least)
    numbered = cut_lineage(positions(items, [], ["order", item], "number").select(item, "number"))
    names = broadcast_if_small(numbered)
    sets = cut_lineage(
        members.join(names, item).groupBy(group).agg(F.array_sort(F.collect_set("number")).alias("items")).groupBy("items").agg(F.count("*").alias("n"))
    )
    sizes = cut_lineage(sets.select(F.explode("items").alias("number"), "n").groupBy("number").agg(F.sum("n").alias("size")))
    length = F.size("items").cast("long")
    pairs, longest = sets.agg(F.sum(length * (length - 1) / 2), F.max(length)).first()
    parts = int(max(PARTS, (pairs or 0) // PAIRS, (longest or 0) // HEADS)) + 1
    dealt = map_batches(sets.where(length > 1), lambda batches: deal(batches, parts), "part int, items array<int>, n array<long>")
    # Every task also needs the sizes of all items; these rows have one for each item.
    known = sizes.groupBy((F.col("number") / 10_000).cast("int")).agg(F.collect_list(F.struct("number", "size")).alias("known"))
    everywhere = known.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.col("known.number").alias("items"), F.col("known.size").alias("n"))
    found = map_batches(
        dealt.withColumn("is_set", F.lit(True)).unionByName(everywhere.withColumn("is_set", F.lit(False))).repartitionById(parts, "part"),
        lambda batches: pairs_of_part(batches, parts, k, least), "a int, b int, shared long, similarity double",
    )
    return (
        found.join(names.select(F.col("number").alias("a"), F.col(item).alias("item")), "a")
        .join(names.select(F.col("number").alias("b"), F.col(item).alias("other")), "b")
        .select("item", "other", "shared", "similarity")
    )


def deal(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Each set for every part that has items of it, up to the last of these."""
    for batch in batches:
        items, lengths = pc.list_flatten(batch["items"]).to_numpy(), pc.list_value_length(batch["items"]).to_numpy()
        starts = np.cumsum(lengths, dtype=np.int64) - lengths
        row = np.repeat(np.arange(len(lengths)), lengths)
        # The last place of each part in each set; a set's first item has no pairs with earlier ones.
        keys, back = np.unique((row * parts + items % parts)[::-1], return_index=True)
        last = len(items) - 1 - back
        row, part = keys // parts, keys % parts
        some = np.flatnonzero(last > starts[row])
        row, part, last = row[some], part[some], last[some]
        for rows in sliced(last - starts[row] + 1):
            places, ends = spans(starts[row[rows]], last[rows] + 1)
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(items[places]))
            n = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32)), pa.array(batch["n"].to_numpy()[row[rows]]))
            yield pa.RecordBatch.from_arrays([pa.array(part[rows].astype(np.int32)), lists, n], names=["part", "items", "n"])


def sliced(lengths: np.ndarray) -> list[np.ndarray]:
    """The places of ``lengths`` in slices that add up to about ``AT_ONCE``."""
    return np.split(np.arange(len(lengths)), np.flatnonzero(np.diff(np.cumsum(lengths, dtype=np.int64) // AT_ONCE)) + 1)


def spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places from each start to before its end, and where each span ends among them."""
    lengths = ends - starts
    until = np.cumsum(lengths)
    return np.arange(lengths.sum()) + np.repeat(starts - until + lengths, lengths), until


def pairs_of_part(batches: Iterator[pa.RecordBatch], parts: int, k: int | None, least: int) -> Iterator[pa.RecordBatch]:
    """The pairs of one part's items with more frequent ones, in both directions."""
    received = [b for b in batches if b.num_rows]
    if not received:
        return
    part = received[0]["part"][0].as_py()
    table = pa.Table.from_batches(received)
    known = table.filter(pc.invert(table["is_set"]))
    numbers = pc.list_flatten(known["items"]).to_numpy()
    sizes = np.zeros(numbers.max() + 1, np.int64)
    sizes[numbers] = pc.list_flatten(known["n"]).to_numpy()
    table = table.filter(table["is_set"])
    items, lengths, n = pc.list_flatten(table["items"]).to_numpy(), pc.list_value_length(table["items"]).to_numpy(), pc.list_flatten(table["n"]).to_numpy()
    del received, known, table
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    own = np.flatnonzero(items % parts == part)
    own = own[np.argsort(items[own], kind="stable")]
    reached = np.zeros(len(sizes))  # similarity that k pairs of the item are known to reach
    found, waiting = [], 0
    for places in np.split(own, np.flatnonzero(np.diff(items[own])) + 1):
        if not len(places) or sizes[items[places[0]]] < least:
            continue
        item = items[places[0]]
        row = np.searchsorted(starts, places, side="right") - 1
        shared = np.zeros(item + 1, np.int64)
        for some in sliced(places - starts[row]):
            earlier, _ = spans(starts[row[some]], places[some])
            times = np.repeat(n[row[some]], places[some] - starts[row[some]])
            np.add.at(shared, items[earlier], times)
        others = np.flatnonzero(shared)
        others = others[sizes[others] >= least]
        shared = shared[others]
        similarity = shared / (sizes[item] + sizes[others] - shared)
        enough = k is None or len(others) <= k
        near = slice(None) if enough else similarity >= np.partition(similarity, -k)[-k]
        back = slice(None) if k is None else similarity >= reached[others]
        for a, b, some in ((np.full(len(others), item), others, near), (others, np.full(len(others), item), back)):
            found.append((a[some], b[some], shared[some], similarity[some]))
            waiting += len(found[-1][0])
        if waiting > AT_ONCE:
            yield nearest(found, reached, k)
            found, waiting = [], 0
    if found:
        yield nearest(found, reached, k)


def nearest(found: list[tuple[np.ndarray, ...]], reached: np.ndarray, k: int | None) -> pa.RecordBatch:
    """The pairs ``found`` that may be among the ``k`` most similar of their first item; raises what is ``reached``."""
    a, b, shared, similarity = map(np.concatenate, zip(*found))
    if k is not None:
        order = np.lexsort((-similarity, a))
        starts = np.flatnonzero(np.diff(a[order], prepend=-1))
        last = order[(starts + k - 1)[np.diff(starts, append=len(order)) >= k]]
        reached[a[last]] = np.maximum(reached[a[last]], similarity[last])
        some = similarity >= reached[a]
        a, b, shared, similarity = a[some], b[some], shared[some], similarity[some]
    columns = [a.astype(np.int32), b.astype(np.int32), shared, similarity]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["a", "b", "shared", "similarity"])
