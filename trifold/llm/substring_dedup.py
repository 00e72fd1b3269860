"""Removal of passages that an earlier document already holds.

Every run of 20 words (a window) that also starts earlier is removed. Grouping
all windows of a corpus would shuffle several times its size, so a first pass
counts them in a count-min sketch, which may count too many but never too few.
A window is counted by its anchor, the smallest hash among its runs of eight
words: equal windows have equal anchors, and neighbouring windows mostly share
one, so the sketch holds far fewer entries than there are windows. Each task
sends its own sketch in parts, parts are added up, and the cells that reached
two come back to all tasks. The second pass groups exactly those windows whose
anchor is estimated to repeat; no repeated window is lost.

The sketch has a fixed size. On more text than it was made for it lets more
windows through to the exact pass, which costs time but changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trifold.llm.tables import identified
from trifold.llm.word_hashes import mixed, sequence_hashes, slices, sliding, word_hashes
from trifold.llm.workers import map_batches

WINDOW = 20
ANCHOR = 8
ROWS = 2
CELL_BITS = 26
PART_BITS = 16
# Anchors and windows that a task gathers before it sends them on.
ANCHORS_AT_ONCE = 2_000_000
WINDOWS_AT_ONCE = 1_000_000


def anchored_windows(words: np.ndarray, ends: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether a window starts at each word, its anchor, and the hashes that are an anchor there."""
    per_text = np.diff(ends)
    left = np.repeat(ends[1:], per_text) - np.arange(len(words))
    whole = left >= window
    short = min(ANCHOR, window)
    runs = sequence_hashes(words, short)
    anchors = sliding(np.minimum, runs, window - short + 1)
    # A run is an anchor if it equals the anchor of a window around it, whose starts are up to here.
    own = np.where(whole, anchors, np.uint64(0))[::-1]
    chosen = sliding(np.maximum, own, window - short + 1)[::-1] == runs
    return whole, anchors, runs[chosen & (left >= short)]


def cells(anchors: np.ndarray, row: int) -> np.ndarray:
    """The sketch cell of each anchor in one of the sketch's rows."""
    return (mixed(anchors + np.uint64(row + 1)) >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def repeated_cells(texts: DataFrame, window: int) -> list[np.ndarray]:
    """For each row of the merged sketch, the cells that counted two or more, as packed bits."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, n = [], 0
        for batch in batches:
            column = batch["text"].fill_null("")
            for low, high in slices(column):
                hashes, ends = word_hashes(column, low, high)
                gathered.append(anchored_windows(hashes[0], ends, window)[2])
                n += len(gathered[-1])
                if n >= ANCHORS_AT_ONCE:
                    yield parts(np.concatenate(gathered))
                    gathered, n = [], 0
        if n:
            yield parts(np.concatenate(gathered))

    def parts(anchors: np.ndarray) -> pa.RecordBatch:
        names, once, more = [], [], []
        for row in range(ROWS):
            found, counts = np.unique(cells(anchors, row), return_counts=True)
            bounds = np.searchsorted(found >> PART_BITS, np.arange((1 << CELL_BITS - PART_BITS) + 1))
            places = (found & (1 << PART_BITS) - 1).astype(np.uint16)
            for part in np.flatnonzero(np.diff(bounds)):
                own = slice(bounds[part], bounds[part + 1])
                names.append((row << CELL_BITS - PART_BITS) + int(part))
                once.append(places[own][counts[own] == 1].tobytes())
                more.append(places[own][counts[own] > 1].tobytes())
        return pa.RecordBatch.from_arrays(
            [pa.array(names, pa.int32()), pa.array(once, pa.binary()), pa.array(more, pa.binary())], ["part", "once", "more"]
        )

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, counts = None, None
        for batch in batches:
            for part, once, more in zip(*(batch[c].to_pylist() for c in ("part", "once", "more"))):
                if part != current:
                    if current is not None:
                        yield summed(current, counts)
                    current, counts = part, np.zeros(1 << PART_BITS, np.uint8)
                seen = np.frombuffer(once, np.uint16)
                counts[seen] = np.minimum(counts[seen] + 1, 2)
                counts[np.frombuffer(more, np.uint16)] = 2
        if current is not None:
            yield summed(current, counts)

    def summed(part: int, counts: np.ndarray) -> pa.RecordBatch:
        bits = np.packbits(counts > 1).tobytes()
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([bits], pa.binary())], ["part", "bits"])

    sent = map_batches(texts.select("text"), sketch, "part int, once binary, more binary")
    merged = map_batches(sent.repartition("part").sortWithinPartitions("part"), add_up, "part int, bits binary")
    sketch_rows = [np.zeros(1 << CELL_BITS - 3, np.uint8) for _ in range(ROWS)]
    size = 1 << PART_BITS - 3
    for part, bits in merged.collect():
        row, place = divmod(part, 1 << CELL_BITS - PART_BITS)
        sketch_rows[row][place * size : (place + 1) * size] = np.frombuffer(bits, np.uint8)
    return sketch_rows


def repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """``doc_id, start, n``: runs of ``n`` windows, the first at word ``start``, that also start earlier."""
    sketch_rows = texts.sparkSession.sparkContext.broadcast(repeated_cells(texts, window))
    kind = texts.schema["doc_id"].dataType.simpleString()

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, n = [], 0
        for batch in batches:
            column, ids = batch["text"].fill_null(""), batch["doc_id"].to_numpy()
            for low, high in slices(column):
                hashes, ends = word_hashes(column, low, high)
                whole, anchors, _ = anchored_windows(hashes[0], ends, window)
                starts = np.flatnonzero(whole)
                for row, bits in enumerate(sketch_rows.value):
                    cell = cells(anchors[starts], row)
                    starts = starts[(bits[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1).astype(bool)]
                text = np.searchsorted(ends, starts, "right") - 1
                gathered.append((
                    sequence_hashes(hashes[0], window)[starts].view(np.int64), sequence_hashes(hashes[1], window)[starts].view(np.int64),
                    ids[low:high][text], starts - ends[text],
                ))
                n += len(starts)
                if n >= WINDOWS_AT_ONCE:
                    yield settled(gathered)
                    gathered, n = [], 0
        if n:
            yield settled(gathered)

    def settled(gathered: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        """First places of each window here; later ones are known to repeat, whatever other tasks find."""
        a, b, ids, starts = (np.concatenate(c) for c in zip(*gathered))
        order = np.lexsort((starts, ids, b, a))
        a, b, ids, starts = a[order], b[order], ids[order], starts[order]
        new = np.concatenate(([True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])))
        group = np.flatnonzero(new)[np.cumsum(new) - 1]
        later = (ids != ids[group]) | (starts != starts[group])
        order = np.flatnonzero(later)[np.lexsort((starts[later], ids[later]))]
        known_ids, known_starts = ids[order], starts[order]
        heads = np.flatnonzero(np.concatenate(([True], (np.diff(known_ids) != 0) | (np.diff(known_starts) > 1)))[: len(order)])
        lengths = known_starts[np.append(heads[1:], len(order)) - 1] - known_starts[heads] + 1 if len(heads) else heads
        first = ~later
        open_n = int(first.sum())
        # Known repeats need no partner: their own place serves as the key.
        columns = {
            "a": np.concatenate([a[first], mixed(known_ids[heads].astype(np.uint64)).view(np.int64)]),
            "b": np.concatenate([b[first], known_starts[heads]]),
            "doc_id": np.concatenate([ids[first], known_ids[heads]]),
            "start": np.concatenate([starts[first], known_starts[heads]]),
            "n": np.concatenate([np.ones(open_n, np.int64), lengths]),
            "known": np.arange(open_n + len(heads)) >= open_n,
        }
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))

    found = map_batches(texts, candidates, f"a bigint, b bigint, doc_id {kind}, start bigint, n bigint, known boolean")
    place = F.struct("doc_id", "start")
    earliest = F.min(F.when(~F.col("known"), place)).over(Window.partitionBy("a", "b"))
    return found.withColumn("earliest", earliest).where(F.col("known") | (place > F.col("earliest"))).select("doc_id", "start", "n")


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_removed, text``: every document without words that repeat earlier text.

    A word goes when it lies in a run of ``window`` words that also starts in
    a document with a smaller ``doc_id``, or earlier in its own. Runs are
    judged on the texts as given. The remaining words are joined by single
    spaces. ``doc_id`` must be a whole number; rows that share one count as
    the same place and are no repeats of each other. A null text has no words.
    """
    texts = identified(docs, "text")
    spans = repeated_windows(texts, window).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("spans"))
    kind = texts.schema["doc_id"].dataType.simpleString()

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, found in zip(batch["text"], batch["spans"]):
                words = (text.as_py() or "").encode().split()
                sizes.append(len(words))
                if found.is_valid:
                    edges = np.zeros(len(words) + 1, np.int64)
                    starts, n = (found.values.field(i).to_numpy() for i in range(2))
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + n - 1 + window, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                removed.append(sizes[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "text"],
            )

    return map_batches(texts.join(spans, "doc_id", "left"), clean, f"doc_id {kind}, n_words bigint, n_removed bigint, text string")
