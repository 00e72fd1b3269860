"""The items a group lacks that are most similar to the ones it has."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trifold.llm.workers import map_batches
from trifold.operators.joins import broadcast_if_small
from trifold.operators.ranking import positions, top_k_per_group
from trifold.session import cut_lineage

# Items are dealt into so many parts; a task compares the items of one part with all others.
PARTS = 48
# Array elements, table cells or suggestions that a task works on at once.
AT_ONCE = 2_000_000
# Neighbours of an item that are looked through first, and how many times more if that was too few.
DEPTH, DEEPER = 32, 8
# A group is wide if it has more than one in so many of all items.
SHARE = 32


def nearest_unseen(members: DataFrame, group: str, item: str, k: int) -> DataFrame:
    """The ``k`` best new items of each group: ``<group>, rank, <item>, score, because``.

    ``members`` holds one row for each item of each group, without repeats or
    nulls. Two items are as similar as the number of groups that hold both
    divided by the number that hold at least one. A new item scores its highest
    similarity to one the group has, named in ``because``. Ties go to the
    smaller item, in both columns.

    The pairs of items, whose number grows with the square of the largest
    groups, never leave a task: each task gets the groups that hold one of its
    items, counts one item's neighbours at a time, and keeps the best ``k`` new
    items for each group. An item among a group's best ``k`` is also among the
    first ``k`` new neighbours of the item behind it, so nothing is lost. A wide
    group goes to every task instead, which looks for the nearest item that the
    group has from each one it lacks. A task holds four bytes for each member of
    its groups, and at most ``SHARE`` more for each member of wide ones.
    """
    sizes = members.groupBy(item).agg(F.count("*").cast("int").alias("size"))
    numbered = cut_lineage(positions(sizes, [], [item], "number"))
    numbers = broadcast_if_small(numbered.select(item, "number"))
    narrow = numbered.count() // SHARE
    parts = F.sequence(F.lit(0), F.lit(PARTS - 1))
    part = F.explode(F.when(F.size("items") > narrow, parts).otherwise(F.array_distinct(F.transform("items", lambda x: x % PARTS))))
    sets = members.join(numbers, item).groupBy(F.col(group).alias("holder")).agg(F.collect_list("number").alias("items"))
    # Every task also needs the sizes of all items.
    known = numbered.groupBy((F.col("number") / 10_000).cast("int")).agg(F.collect_list(F.struct("number", "size")).alias("known"))
    everywhere = known.select(
        F.explode(parts).alias("part"), F.col("known.number").alias("items"), F.col("known.size").alias("sizes")
    )
    dealt = sets.withColumn("part", part).unionByName(everywhere, allowMissingColumns=True).repartitionById(PARTS, "part")
    kind = members.schema[group].dataType.simpleString()
    found = map_batches(dealt, lambda batches: suggestions(batches, narrow, k), f"holder {kind}, other int, because int, score double")
    # The highest score, then the smallest item, is the least pair.
    reason = F.min(F.struct((-F.col("score")).alias("distance"), "because")).alias("reason")
    best = top_k_per_group(found.groupBy("holder", "other").agg(reason), ["holder"], [F.asc("reason.distance"), F.asc("other")], k)
    return (
        best.select(F.col("holder").alias(group), "rank", F.col("other").alias("number"), (-F.col("reason.distance")).alias("score"), F.col("reason.because").alias("behind"))
        .join(numbers, "number")
        .join(numbers.select(F.col("number").alias("behind"), F.col(item).alias("because")), "behind")
        .select(group, "rank", item, "score", "because")
    )


class Groups:
    """The items of many groups, end to end in one array; wide groups also as rows of a table with a column for each item."""

    def __init__(self, lists: pa.ListArray, columns: int, narrow: int) -> None:
        self.starts = lists.offsets.to_numpy()[:-1].astype(np.int64)
        self.lengths = np.diff(lists.offsets.to_numpy())
        self.items = lists.values.to_numpy()
        self.wide = np.flatnonzero(self.lengths > narrow)
        self.is_wide = self.lengths > narrow
        self.has = np.zeros((len(self.wide), columns), np.uint8)
        for has, row in zip(self.has, self.wide):
            has[self.items[self.starts[row] : self.starts[row] + self.lengths[row]]] = 1

    def slices(self, rows: np.ndarray, width: int = 1) -> Iterator[np.ndarray]:
        """``rows`` in slices of about ``AT_ONCE`` items, or cells of a table ``width`` wide."""
        ends = np.cumsum(np.maximum(self.lengths[rows], width), dtype=np.int64)
        return iter(np.split(rows, np.flatnonzero(np.diff(ends // AT_ONCE)) + 1))

    def of(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The items of ``rows``, and for each the place of its group in ``rows``."""
        lengths = self.lengths[rows]
        place = np.repeat(np.arange(len(rows)), lengths)
        first = self.starts[rows] - (np.cumsum(lengths, dtype=np.int64) - lengths)
        return self.items[np.arange(len(place)) + first[place]], place


def suggestions(batches: Iterator[pa.RecordBatch], narrow: int, k: int) -> Iterator[pa.RecordBatch]:
    """The best ``k`` new items of each group, as far as one part's items suggest them."""
    received = [b for b in batches if b.num_rows]
    if not received:
        return
    table = pa.Table.from_batches(received)
    is_size = pc.is_valid(table["sizes"])
    known = table.filter(is_size)
    table = table.filter(pc.invert(is_size)).select(["holder", "items", "part"]).combine_chunks()
    if not table.num_rows:
        return
    numbers = pc.list_flatten(known["items"]).to_numpy()
    sizes = np.zeros(numbers.max() + 1, np.int64)
    sizes[numbers] = pc.list_flatten(known["sizes"]).to_numpy()
    groups = Groups(table["items"].chunk(0), len(sizes), narrow)
    found, waiting = [], 0
    for item, rows in holders(groups, table["part"].to_numpy()):
        others, similarity = neighbours(groups, sizes, item, rows)
        rows = rows[~groups.is_wide[rows]]
        for row, other, score in unseen_neighbours(groups, others, similarity, rows, len(sizes), k):
            found.append((row, other, np.full(len(row), item, np.int32), score))
            waiting += len(row)
        for row, because, score in seen_neighbours(groups, others, similarity, item):
            found.append((row, np.full(len(row), item, np.int32), because, score))
            waiting += len(row)
        if waiting > AT_ONCE:
            yield best_of(found, table["holder"], k)
            found, waiting = [], 0
    if found:
        yield best_of(found, table["holder"], k)


def holders(groups: Groups, part: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each item of the part with the groups that hold it."""
    row = np.repeat(np.arange(len(part), dtype=np.int32), groups.lengths)
    own = np.flatnonzero(groups.items % PARTS == part[row])
    own = own[np.argsort(groups.items[own], kind="stable")]
    items, firsts = np.unique(groups.items[own], return_index=True)
    return zip(items.tolist(), np.split(row[own], firsts[1:]))


def neighbours(groups: Groups, sizes: np.ndarray, item: int, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The items that share a group with ``item``, which ``rows`` hold, and their similarity to it."""
    shared = np.zeros(len(sizes), np.int64)
    for some in groups.slices(rows[~groups.is_wide[rows]]):
        shared += np.bincount(groups.of(some)[0], minlength=len(sizes))
    wide = np.flatnonzero(groups.has[:, item])
    for first in range(0, len(wide), 255):  # as many as a byte can count
        shared += groups.has[wide[first : first + 255]].sum(axis=0, dtype=np.uint8)
    shared[item] = 0
    others = np.flatnonzero(shared)
    return others.astype(np.int32), shared[others] / (sizes[item] + sizes[others] - shared[others])


def seen_neighbours(groups: Groups, others: np.ndarray, similarity: np.ndarray, item: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each wide group that lacks ``item``, the most similar item that it has."""
    left = np.flatnonzero(groups.has[:, item] == 0)
    depth = DEPTH
    while len(left) and len(others):
        nearest = first_places(similarity, depth)
        has = groups.has[left[:, None], others[nearest]]
        at = has.argmax(axis=1)
        hit = has[np.arange(len(left)), at] == 1
        yield groups.wide[left[hit]].astype(np.int32), others[nearest[at[hit]]], similarity[nearest[at[hit]]]
        if len(nearest) == len(others):
            return
        left = left[~hit]
        depth *= DEEPER


def unseen_neighbours(
    groups: Groups, others: np.ndarray, similarity: np.ndarray, rows: np.ndarray, columns: int, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each of ``rows``, the ``k`` most similar of ``others`` that the group lacks."""
    place = np.full(columns, -1, np.int32)
    depth = DEPTH + k
    while len(rows) and len(others):
        nearest = first_places(similarity, depth)
        place[others[nearest]] = np.arange(len(nearest))
        unfinished = []
        for some in groups.slices(rows, len(nearest)):
            items, row = groups.of(some)
            at = place[items]
            new = np.ones((len(some), len(nearest)), bool)
            new[row[at >= 0], at[at >= 0]] = False
            count = np.cumsum(new, axis=1, dtype=np.int32)
            done = (count[:, -1] >= k) | (len(nearest) == len(others))
            row, at = np.nonzero(new & (count <= k) & done[:, None])
            yield some[row], others[nearest[at]], similarity[nearest[at]]
            unfinished.append(some[~done])
        rows = np.concatenate(unfinished)
        depth *= DEEPER


def first_places(similarity: np.ndarray, depth: int) -> np.ndarray:
    """Places of the ``depth`` highest values, highest first and equal ones in order."""
    if depth >= len(similarity):
        return np.argsort(-similarity, kind="stable")
    least = np.partition(similarity, len(similarity) - depth)[len(similarity) - depth]
    high = np.flatnonzero(similarity >= least)
    return high[np.argsort(-similarity[high], kind="stable")[:depth]]


def best_of(found: list[tuple[np.ndarray, ...]], holder: pa.ChunkedArray, k: int) -> pa.RecordBatch:
    """The best ``k`` different items of each group among those ``found``."""
    row, other, because, score = map(np.concatenate, zip(*found))
    order = np.lexsort((because, -score, other, row))
    once = np.ones(len(order), bool)
    once[1:] = (np.diff(row[order]) != 0) | (np.diff(other[order]) != 0)
    order = order[once]
    order = order[np.lexsort((other[order], -score[order], row[order]))]
    firsts = np.flatnonzero(np.diff(row[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(firsts, np.diff(firsts, append=len(order)))
    order = order[rank < k]
    names = ["holder", "other", "because", "score"]
    holders_ = holder.chunk(0).take(pa.array(row[order]))
    return pa.RecordBatch.from_arrays([holders_, pa.array(other[order]), pa.array(because[order]), pa.array(score[order])], names=names)
