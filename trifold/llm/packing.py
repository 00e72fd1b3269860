"""Packing token pieces into as few fixed-length sequences as possible.

How pieces fit together depends on their lengths alone, and there are no more
lengths than a sequence has tokens. Spark counts the pieces of each length;
the packing is solved on those few counts as a list of fillings, each used for
many sequences at once; then every piece finds its place by its number among
the pieces of its length.

The solver completes one sequence at a time around the largest remaining
length. It tries only fillings that no other filling dominates, drops branches
whose wasted tokens could not beat the best packing known, and starts from a
best-fit packing.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trifold.llm.numbering import number_rows
from trifold.llm.tables import identified
from trifold.llm.tokens import encoder
from trifold.llm.workers import map_batches
from trifold.session import cut_lineage

Filling = tuple[tuple[int, ...], int]
# Fillings looked at before the best packing found so far is taken.
MAX_STEPS = 200_000


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """``doc_id, piece, start, length, ids``: each text's tokens and end id in pieces that fit.

    Only texts with more than ``capacity`` tokens are cut; all their pieces
    but the first are full. ``ids`` are little-endian unsigned 32-bit numbers.
    A null text has just its end id.
    """
    texts = identified(docs, "text")
    kind = texts.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "piece", "start", "length", "ids"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ending = np.array([end_id], np.uint32).tobytes()
        for batch in batches:
            rows, pieces, starts, lengths, ids = [], [], [], [], []
            for row, found in enumerate(encoder(tokenizer).encode(batch["text"])):
                data = found.tobytes() + ending
                n = len(data) // 4
                bounds = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
                for piece, (start, end) in enumerate(zip(bounds, bounds[1:])):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(end - start)
                    ids.append(data[4 * start : 4 * end])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                 pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())], names,
            )

    return map_batches(texts, cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids binary")


def pack(pieces: DataFrame, capacity: int, keys: list[str], max_steps: int = MAX_STEPS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Pieces of a sequence follow each other without a gap from offset 0.
    ``keys`` identify a piece; pieces equal in all of them each get a place.
    """
    pieces = cut_lineage(pieces)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().limit(capacity + 1).collect()}
    if any(length is None or not 1 <= length <= capacity for length in counts):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    slots = places(fill_sequences(counts, capacity, max_steps))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        row = np.searchsorted(slots["key"], (length.to_numpy() << 48) + number.to_numpy(), "right") - 1
        sequence = slots["sequence"][row] + number.to_numpy() - slots["first"][row]
        return pd.DataFrame({"sequence_id": sequence, "offset": slots["offset"][row]})

    numbered = number_rows(pieces, keys, "_number", within="length", buckets=256)
    return numbered.withColumn("_place", place("length", "_number")).select(*pieces.columns, "_place.*")


def places(fillings: list[Filling]) -> dict[str, np.ndarray]:
    """For each length, from which piece on which sequences and offsets are given out."""
    used: Counter[int] = Counter()
    rows, sequence = [], 0
    for lengths, copies in fillings:
        offset = 0
        for length in lengths:
            rows.append(((length << 48) + used[length], used[length], sequence, offset))
            used[length] += copies
            offset += length
        sequence += copies
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return dict(zip(("key", "first", "sequence", "offset"), table.T))


def fill_sequences(counts: dict[int, int], capacity: int, max_steps: int = MAX_STEPS) -> list[Filling]:
    """Fillings, each with its number of copies, that use up all lengths in few sequences."""
    counts = {length: n for length, n in counts.items() if n}
    total = sum(length * n for length, n in counts.items())
    least = max(-(-total // capacity), sum(n for length, n in counts.items() if 2 * length > capacity))
    best = best_fit(counts, capacity)
    steps = iter(range(max_steps))
    while (sequences := sum(n for _, n in best)) > least:
        better = complete(counts, capacity, (sequences - 1) * capacity - total, steps)
        if better is None:
            break
        best = better
    return best


def copies_of(filling: tuple[int, ...], left: dict[int, int]) -> int:
    return min(left.get(length, 0) // n for length, n in Counter(filling).items())


def take(filling: tuple[int, ...], copies: int, left: dict[int, int]) -> None:
    """Use up (or, with negative ``copies``, give back) the lengths of a filling."""
    for length in filling:
        left[length] = left.get(length, 0) - copies
        if not left[length]:
            del left[length]


def best_fit(counts: dict[int, int], capacity: int) -> list[Filling]:
    """Close each sequence with the largest lengths that still fit."""
    left, fillings = dict(counts), []
    while left:
        filling, gap, spare = [], capacity, dict(left)
        while fitting := max((x for x in spare if x <= gap), default=0):
            filling.append(fitting)
            gap -= fitting
            take((fitting,), 1, spare)
        fillings.append((tuple(filling), copies_of(tuple(filling), left)))
        take(*fillings[-1], left)
    return fillings


def complete(counts: dict[int, int], capacity: int, waste: int, steps: Iterator[int]) -> list[Filling] | None:
    """A packing that wastes at most ``waste`` tokens, or None if none is found in the given steps."""
    left, chosen, levels = dict(counts), [], []
    while left:
        largest = max(left)
        levels.append(undominated(largest, capacity - largest, left, waste, steps))
        while levels and (filling := next(levels[-1], None)) is None:
            levels.pop()
            if not chosen:
                return None
            undone, copies = chosen.pop()
            take(undone, -copies, left)
            waste += copies * (capacity - sum(undone))
        lost = capacity - sum(filling)
        copies = copies_of(filling, left)
        copies = min(copies, waste // lost) if lost else copies
        chosen.append((filling, copies))
        take(filling, copies, left)
        waste -= copies * lost
    return chosen


def undominated(largest: int, gap: int, left: dict[int, int], waste: int, steps: Iterator[int]) -> Iterator[tuple[int, ...]]:
    """Fillings around ``largest`` worth trying, fullest first, each wasting at most ``waste``.

    One length that fills the gap exactly is at least as good as any other
    filling. Otherwise a filling is dominated if a remaining length could
    replace some of its lengths and still fit.
    """
    spare = dict(left)
    take((largest,), 1, spare)
    if gap in spare or not gap:
        yield (largest, gap) if gap else (largest,)
        return
    lengths = sorted((x for x in spare if x < gap), reverse=True)
    for most_lost in sorted({0, min(waste, gap)}):
        for filling in subsets(lengths, 0, gap, spare, most_lost, steps):
            lost = gap - sum(filling)
            if (most_lost == 0 or lost) and not (lost and dominated(filling, lost, spare)):
                yield (largest, *filling)


def subsets(
    lengths: list[int], at: int, gap: int, spare: dict[int, int], waste: int, steps: Iterator[int]
) -> Iterator[tuple[int, ...]]:
    """Lengths from ``lengths[at:]`` that leave at most ``waste`` of the gap, largest first."""
    if gap <= waste:
        yield ()
    for i in range(at, len(lengths)):
        for n in range(min(spare[lengths[i]], gap // lengths[i]), 0, -1):
            if next(steps, None) is None:
                return
            for rest in subsets(lengths, i + 1, gap - n * lengths[i], spare, waste, steps):
                yield (*[lengths[i]] * n, *rest)


def dominated(filling: tuple[int, ...], lost: int, spare: dict[int, int]) -> bool:
    """Whether an unused length could take the place of some of the filling's, or of the lost tokens."""
    sums = {0}
    for length in filling:
        sums |= {s + length for s in sums}
    used = Counter(filling)
    return any(n > used[x] and any(s < x <= s + lost for s in sums) for x, n in spare.items())
