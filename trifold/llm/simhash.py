"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Documents whose 64-bit fingerprints differ in at most ``max_bits`` bits are
linked. Comparing all pairs is avoided by an embedding: a fingerprint is cut
into 16 segments of 4 bits and mapped to the number of set bits of each. The
Manhattan distance of two such count vectors never exceeds the bit distance,
so linked fingerprints always lie close together on the count grid. Two
vectors within distance d share a grid cell that is at most half of d (rounded
up) steps from one and half of d (rounded down) from the other; every
fingerprint registers in the cells that near, and cells with one visitor are
dropped. What remains is verified exactly in the same way on the bits
themselves: inside a shared cell, two fingerprints are linked when some 64-bit
value is within those half distances of both. All fingerprints around such a
value link to one of them, so a cluster of any size costs links in proportion
to its size, not to its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trifold.llm.components import connected_components
from trifold.llm.tables import identified
from trifold.llm.workers import map_batches
from trifold.session import cut_lineage

HASH_SEED = 42
# For each byte value, its 8 bits (highest first) as 8 one-byte counters.
_BIT_COUNTERS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64).ravel()


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of a text as a signed 64-bit number; 0 for a text without words.

    A-Z are lower-cased, words are runs of anything but ASCII white space, and
    each run of ``words`` words (the whole text if it has fewer) votes with the
    bits of its XXH64. A bit is set when over half of the votes set it.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(tokens) - words + 1)
    last = ends[words - 1 :] if len(tokens) >= words else ends[-1:]
    digest = xxhash.xxh64_digest
    votes = b"".join([digest(joined[s:e], HASH_SEED) for s, e in zip(starts[:n].tolist(), last.tolist())])
    counters = _BIT_COUNTERS[np.frombuffer(votes, np.uint8)].reshape(n, 8)
    # A one-byte counter holds 255 votes.
    sums = np.add.reduceat(counters, np.arange(0, n, 255), axis=0).view(np.uint8).reshape(-1, 64)
    majority = 2 * sums.sum(axis=0, dtype=np.int64) > n
    return int(np.packbits(majority).view(">i8")[0])


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, fingerprint`` of every document."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([fingerprint(text.as_py(), words) for text in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], found], ["doc_id", "fingerprint"])

    source = identified(docs, "text")
    kind = source.schema["doc_id"].dataType.simpleString()
    return map_batches(source, read, f"doc_id {kind}, fingerprint bigint")


def segment_counts(bits: Column) -> Column:
    """Set bits of each of the 16 four-bit segments, as 16 four-bit numbers."""
    lowest = F.lit(0x1111111111111111)
    first, *rest = [F.shiftrightunsigned(bits, i).bitwiseAND(lowest) for i in range(4)]
    return sum(rest, first)


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints at most ``max_bits`` apart."""
    near, far = max_bits // 2, (max_bits + 1) // 2
    flips = [(k, sum(1 << i for i in c)) for k in range(far + 1) for c in combinations(range(64), k)]
    masks = F.array(*[F.lit(m - (m >> 63 << 64)) for _, m in flips])
    fp, cell = F.col("fingerprint"), F.col("cell")

    around = F.transform(masks, lambda m: fp.bitwiseXOR(m))
    visits = prints.select("fingerprint", F.explode(F.array_distinct(F.transform(around, segment_counts))).alias("cell"))
    shared = (
        visits.groupBy("cell").agg(F.min("fingerprint").alias("first"), F.max("fingerprint").alias("last"))
        .where(F.col("first") < F.col("last")).select("cell")
    )
    points = F.filter(around, lambda x: segment_counts(x) == cell)
    meetings = cut_lineage(visits.join(shared, "cell").select("fingerprint", F.explode(points).alias("point")))
    distance = F.bit_count(fp.bitwiseXOR(F.col("point")))
    hubs = (
        meetings.groupBy("point")
        .agg(F.min(F.when(distance <= near, fp)).alias("hub"), F.count("*").alias("n"))
        .where((F.col("n") > 1) & F.col("hub").isNotNull())
    )
    return meetings.join(hubs, "point").where(fp != F.col("hub")).select(fp.alias("a"), F.col("hub").alias("b"))


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` reachable over links between
    fingerprints at most ``max_bits`` apart; a document without links has its
    own. Documents without words share fingerprint 0 and are linked like any
    others. A repeated row is returned as often as it is given.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be between 0 and 3")
    prints = cut_lineage(fingerprints(docs, words))
    groups = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(near_links(groups.select("fingerprint"), max_bits), "a", "b")
    rooted = groups.join(roots, groups["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")
