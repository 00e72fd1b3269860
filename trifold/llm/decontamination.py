"""Benchmark passages inside documents, found by Wu-Manber search over words.

A benchmark item is searched by its windows of 13 consecutive words. For every
pair of neighbouring words the search knows how far the next possible match
is at least, so on ordinary text it skips twelve words at a time. Where a pair
ends some window, the few windows with that ending are compared word by word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from uuid import uuid4

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trifold.llm.tables import identified
from trifold.llm.workers import map_batches
from trifold.session import cut_lineage

WINDOW = 13
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Benchmark text that one pass over the documents searches for; more text takes more passes.
# A megabyte takes some 60 MB of memory in every Python process.
PASS_BYTES = 4_000_000


def words_of(text: str | None) -> list[bytes]:
    """Words of a text with A-Z lower-cased; other scripts' letters count as word characters."""
    return WORD.findall((text or "").encode().lower())


class WindowSearch:
    """Finds the windows of given items, all of one length, in a list of words.

    A window is kept as its item's number and its end in that item's words,
    so that the words themselves are stored once.
    """

    def __init__(self, items: dict[int, list[bytes]], length: int):
        self.items, self.length = items, length
        self.block = min(2, length)
        self.no_match = length - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.endings: dict[tuple[bytes, ...], list[tuple[int, int]]] = defaultdict(list)
        for item, words in items.items():
            last = len(words)
            for end in range(self.block, last + 1):
                block = tuple(words[end - self.block : end])
                # Words until the next window that could hold the block where it stands ends.
                step = max(0, length - end)
                self.shifts[block] = min(self.shifts.get(block, self.no_match), step)
                if end >= length:
                    self.endings[block].append((item, end))

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """Start and item of every occurrence."""
        shift, no_match, block, length = self.shifts.get, self.no_match, self.block, self.length
        end, n = length, len(words)
        while end <= n:
            ending = tuple(words[end - block : end])
            step = shift(ending, no_match)
            if step == 0:
                found = words[end - length : end]
                for item, last in self.endings[ending]:
                    if self.items[item][last - length : last] == found:
                        yield end - length, item
                step = 1
            end += step


def searches(texts: list[str | None]) -> list[WindowSearch]:
    """One search per window length: 13 words, and the length of each shorter item."""
    by_length: dict[int, dict[int, list[bytes]]] = defaultdict(dict)
    same: dict[bytes, bytes] = {}
    for i, text in enumerate(texts):
        words = [same.setdefault(word, word) for word in words_of(text)]
        if words:
            by_length[min(WINDOW, len(words))][i] = words
    return [WindowSearch(items, length) for length, items in by_length.items()]


_ready: dict[str, list[WindowSearch]] = {}


def ready_searches(name: str, texts: Broadcast) -> list[WindowSearch]:
    """The searches for a part of a benchmark, built once in each Python process and kept until the next part."""
    if name not in _ready:
        _ready.clear()
        _ready[name] = searches(texts.value)
    return _ready[name]


def search_pass(texts: DataFrame, items: list[tuple[str, str | None]]) -> DataFrame:
    """``doc_id, digest, n_words, spans, items`` for one part of a benchmark."""
    names = [name for name, _ in items]
    shared = texts.sparkSession.sparkContext.broadcast([text for _, text in items])
    part = uuid4().hex

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finders = ready_searches(part, shared)
        for batch in batches:
            sizes, spans, found = [], [], []
            for text in batch["text"]:
                words = words_of(text.as_py())
                hits = {(start, start + f.length, item) for f in finders for start, item in f.find(words)}
                sizes.append(len(words))
                spans.append([{"first": a, "end": b} for a, b in sorted({(a, b) for a, b, _ in hits})])
                found.append([names[i] for i in sorted({item for _, _, item in hits})])
            span = pa.struct([("first", pa.int64()), ("end", pa.int64())])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["digest"], pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(span)), pa.array(found, pa.list_(pa.string()))],
                ["doc_id", "digest", "n_words", "spans", "items"],
            )

    kind = texts.schema["doc_id"].dataType.simpleString()
    columns = "digest string, n_words bigint, spans array<struct<first: bigint, end: bigint>>, items array<string>"
    return map_batches(texts, scan, f"doc_id {kind}, {columns}")


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """``doc_id, n_words, n_hit, items, spans, contaminated`` of every document.

    A word is hit when any occurrence of an item's window covers it; ``items``
    lists the items that occur, sorted as text, and ``spans`` the word ranges
    of the occurrences. A document is contaminated when at least a twentieth
    of its words are hit. An item shorter than a window is searched whole;
    texts without words, null ones included, never match. Every row has a
    result of its own, also where rows or ids repeat.

    A benchmark with more than ``pass_bytes`` of text is searched in parts,
    one after the other.
    """
    texts = identified(docs, "text")
    known = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where(F.col("item_id").isNotNull())
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_passes = 1 + size // pass_bytes
    part = F.pmod(F.xxhash64("item_id"), F.lit(n_passes))
    if n_passes == 1:
        found = search_pass(texts.withColumn("digest", F.lit(None).cast("string")), [tuple(r) for r in known.collect()])
    else:
        # Rows that agree in id and text get the same result in every pass, so these tell which results belong together.
        texts = texts.withColumn("digest", F.sha2(F.encode(F.coalesce("text", F.lit("")), "UTF-8"), 256))
        passes = [cut_lineage(search_pass(texts, [tuple(r) for r in known.where(part == i).collect()])) for i in range(n_passes)]
        joined = reduce(DataFrame.union, passes).groupBy("doc_id", "digest").agg(
            F.max("n_words").alias("n_words"), F.array_distinct(F.flatten(F.collect_list("spans"))).alias("spans"),
            F.flatten(F.collect_list("items")).alias("items"), (F.count("*") / n_passes).cast("int").alias("copies"),
        )
        found = joined.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    covered = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
        lambda s, x: F.struct(
            F.greatest(s["end"], x["end"]).alias("end"),
            (s["n"] + F.greatest(x["end"] - F.greatest(s["end"], x["first"]), F.lit(0))).alias("n"),
        ),
        lambda s: s["n"],
    )
    return found.select(
        "doc_id", "n_words", covered.alias("n_hit"), F.array_sort(F.array_distinct("items")).alias("items"), "spans"
    ).withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
