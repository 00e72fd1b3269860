"""Compression of vectors into a few bytes each by a learned product code.

A vector is cut into equal parts, and each part is replaced by the number of
the nearest entry in its position's codebook. The codebooks are learned on all
vectors by Lloyd's rounds in whole numbers, so results never depend on how
rows are spread over machines.

A round rarely moves every entry. Each part therefore keeps its entry and the
exact distance to it. Where that entry stayed in place, the part is compared
with the moved entries only, as no other distance has changed; where it moved,
the part is compared with the whole codebook again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trifold.llm.workers import map_batches
from trifold.session import cut_lineage

# Vector components are rounded down to multiples of one 1,024th.
SCALE = 1024
# Whole numbers up to this size are exact in double precision.
EXACT = 2**53


def usable(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & finite


def whole_parts(vectors: pa.Array, parts: int) -> np.ndarray:
    """Scaled components as an array of vectors by parts by components."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * SCALE).reshape(len(vectors), parts, -1)


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of and squared distance to each point's nearest entry; the first of equally near ones."""
    distances = (entries**2).sum(axis=1) - 2 * (points @ entries.T)
    found = distances.argmin(axis=1)
    return found, distances[np.arange(len(points)), found] + (points**2).sum(axis=1)


def reassign(points: np.ndarray, entry: np.ndarray, distance: np.ndarray, codebook: np.ndarray, moved: np.ndarray) -> None:
    """Update the entries and distances of one part position after the ``moved`` entries changed.

    An ``entry`` of -1 stands for a part that has none yet.
    """
    stale = (entry < 0) | moved[entry]
    if stale.any():
        entry[stale], distance[stale] = nearest(points[stale], codebook)
    changed = np.flatnonzero(moved)
    fixed = np.flatnonzero(~stale)
    if len(changed) and len(fixed):
        rival, rival_distance = nearest(points[fixed], codebook[changed])
        rival = changed[rival]
        closer = (rival_distance < distance[fixed]) | ((rival_distance == distance[fixed]) & (rival < entry[fixed]))
        entry[fixed[closer]], distance[fixed[closer]] = rival[closer], rival_distance[closer]


def assigned(rows: DataFrame, codebook: np.ndarray, moved: np.ndarray) -> DataFrame:
    """``rows`` with ``entries`` and ``distances`` brought up to date with the codebook."""
    parts = len(codebook)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = whole_parts(batch["vector"], parts)
            entries = batch["entries"].flatten().to_numpy().reshape(-1, parts).astype(np.int64)
            distances = batch["distances"].flatten().to_numpy().reshape(-1, parts).astype(np.float64)
            for i in range(parts):
                reassign(points[:, i], entries[:, i], distances[:, i], codebook[i], moved[i])
            bounds = pa.array(np.arange(0, entries.size + 1, parts, dtype=np.int32))
            state = [
                pa.ListArray.from_arrays(bounds, pa.array(entries.ravel().astype(np.int16))),
                pa.ListArray.from_arrays(bounds, pa.array(distances.ravel().astype(np.int64))),
            ]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], batch["vector"], *state], batch.schema.names)

    return map_batches(rows, scan, rows.schema)


def entry_sums(rows: DataFrame, shape: tuple[int, int, int]) -> tuple[np.ndarray, np.ndarray]:
    """How many parts each entry has, and the sums of their components.

    Every task adds up its own rows; Spark adds the tasks' sums, of which
    there are as many as the codebooks have numbers.
    """
    parts, entries, width = shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            points = whole_parts(batch["vector"], parts)
            chosen = batch["entries"].flatten().to_numpy().reshape(-1, parts)
            for i in range(parts):
                totals[i, :, 0] += np.bincount(chosen[:, i], minlength=entries)
                for j in range(width):
                    totals[i, :, j + 1] += np.bincount(chosen[:, i], points[:, i, j], entries).astype(np.int64)
        places = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(totals.ravel()[places])], ["place", "total"])

    sums = np.zeros(parts * entries * (width + 1), np.int64)
    found = map_batches(rows.select("vector", "entries"), add_up, "place bigint, total bigint")
    for place, total in found.groupBy("place").agg(F.sum("total")).collect():
        sums[place] = total
    sums = sums.reshape(parts, entries, width + 1)
    return sums[:, :, 0], sums[:, :, 1:]


def first_codebook(rows: DataFrame, parts: int, entries: int) -> np.ndarray:
    """The parts of the vectors with the smallest ids, one vector for each id."""
    ids = rows.select("vec_id").distinct().orderBy("vec_id").limit(entries)
    chosen = rows.join(F.broadcast(ids), "vec_id").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    vectors = [r.vector for r in chosen.orderBy("vec_id").collect()]
    return np.ascontiguousarray(whole_parts(pa.array(vectors), parts).swapaxes(0, 1))


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Learn codebooks on all vectors and encode each with them.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Returns
    ``vec_id, label, entries, error`` (the entry of each part, and the squared
    distance between vector and entries) and the codebooks, an array of parts
    by entries by components. A codebook starts with the vectors of the
    smallest ids and has fewer entries when there are fewer ids.

    Rows without an id or with an unusable vector (null, empty, or with null
    or non-finite components) are left out, as are vectors of another length
    than that of the smallest id. A repeated row counts and is returned as
    often as it is given. Without any vector the codebooks are empty.

    Raises ``ValueError`` if vectors can't be cut into equal parts, or have
    components so large that their distances would not be exact.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").alias("vector")).where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    first = rows.agg(F.min(F.struct("vec_id", F.size("vector").alias("length")))["length"]).first()[0]
    result = ["vec_id", "label", "entries", F.aggregate("distances", F.lit(0).cast("long"), lambda a, x: a + x).alias("error")]
    rows = rows.withColumn("entries", F.array_repeat(F.lit(-1).cast("short"), parts))
    rows = rows.withColumn("distances", F.array_repeat(F.lit(0).cast("long"), parts))
    if first is None:
        return rows.select(*result), np.zeros((parts, 0, 0))
    if first % parts:
        raise ValueError(f"vectors of {first} components can't be cut into {parts} equal parts")
    rows = rows.where(F.size("vector") == first)
    largest = rows.agg(F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))).first()[0]
    if 4 * (SCALE * largest + 1) ** 2 * first >= EXACT:
        raise ValueError(f"a vector component of size {largest} is too large for exact distances")

    codebook = first_codebook(rows, parts, entries)
    moved = np.ones(codebook.shape[:2], bool)
    # Kept from one round to the next; what a lost executor held is computed again from the table.
    previous, current = None, assigned(rows, codebook, moved).persist()
    for _ in range(rounds):
        counts, sums = entry_sums(current, codebook.shape)
        if previous:
            previous.unpersist()
        means = np.where(counts[:, :, None] > 0, sums // np.maximum(counts, 1)[:, :, None], codebook)
        moved = (means != codebook).any(axis=2)
        if not moved.any():
            break
        codebook = means.astype(np.float64)
        previous, current = current, assigned(current, codebook, moved).persist()
    encoded = cut_lineage(current.select(*result))
    for kept in filter(None, (previous, current)):
        kept.unpersist()
    return encoded, codebook.astype(np.int64)


def restored(encoded: DataFrame, codebook: np.ndarray) -> DataFrame:
    """``vec_id, embedding``: the vectors that the codes stand for, near the ones encoded."""
    books = (codebook + 0.5) / SCALE

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = batch["entries"].flatten().to_numpy().reshape(-1, len(books))
            found = np.concatenate([book[chosen[:, i]] for i, book in enumerate(books)], axis=1)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(list(found), pa.list_(pa.float64()))], ["vec_id", "embedding"])

    kind = encoded.schema["vec_id"].dataType.simpleString()
    return map_batches(encoded.select("vec_id", "entries"), look_up, f"vec_id {kind}, embedding array<double>")
