"""Ranked search in documents by bit-sliced signatures.

The index keeps a Bloom signature of every document's terms, turned on its
side: for blocks of documents it stores, for each signature bit, which of the
documents have it. A term's bits, taken together, show every document that
holds the term and a few that don't. Terms that occur twice, four times and so
on enter the signature again under those counts, so the slices also bound how
often a term occurs. Adding up the terms' greatest possible scores gives an
upper bound of every document's score.

The documents with the highest bounds are scored exactly first. All others
whose bound reaches the last place of those are then scored exactly too, so
the ranking is that of comparing every document in full.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import nsmallest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trifold.llm.tables import identified
from trifold.llm.word_hashes import mixed, slices, word_hashes
from trifold.llm.workers import map_batches
from trifold.operators.ranking import top_k_per_group
from trifold.session import cut_lineage

TERM = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_TERMS_ONLY = bytes(ord(" ") if TERM.match(bytes([b])) is None else b + 32 if 65 <= b <= 90 else b for b in range(256))
BITS_PER_TERM = 16
BITS_AT_ONCE = 3
BLOCK_DOCUMENTS = 1024
BLOCK_BITS = 1 << 23
# Documents scored exactly to find how good the last place is, as a multiple of the places.
FIRST_LOOK = 10
# Terms of search texts that a task looks at together, and search text handled in one pass over the index.
TERMS_AT_ONCE = 4096
PASS_BYTES = 8_000_000
# Documents that are looked up by a broadcast of their ids; more are joined by a shuffle.
MAX_BROADCAST_PAIRS = 1_000_000


def terms_of(text: str | None) -> list[bytes]:
    """Runs of letters and digits with A-Z lower-cased; other scripts' characters count as letters."""
    return TERM.findall((text or "").encode().lower())


def term_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """The hashes of each text's terms in turn."""
    texts = pa.concat_arrays([texts.fill_null("")])
    _, offsets, data = texts.buffers()
    plain = pa.py_buffer((data.to_pybytes() if data else b"").translate(_TERMS_ONLY))
    texts = pa.StringArray.from_buffers(len(texts), offsets, plain, offset=texts.offset)
    for low, high in slices(texts):
        (hashes, _), bounds = word_hashes(texts, low, high)
        for start, end in zip(bounds[:-1], bounds[1:]):
            yield hashes[start:end]


def signature_places(terms: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    """The signature bits of terms that occur at least ``2 ** level`` times, one column for each term."""
    spread = mixed(terms + np.uint64(level))
    step = (spread >> np.uint64(32)) | np.uint64(1)
    return np.stack([(spread + np.uint64(i) * step) % np.uint64(n_bits) for i in range(BITS_AT_ONCE)]).astype(np.int64)


def signature_block(documents: list[tuple[np.ndarray, np.ndarray]], n_bits: int) -> tuple[np.ndarray, int, np.ndarray, np.ndarray]:
    """Bit slices and highest level of documents given as terms and their counts, with all terms and their numbers of documents."""
    marks = np.zeros((n_bits, -(-len(documents) // 8) * 8), bool)
    levels = 0
    for i, (terms, counts) in enumerate(documents):
        level = 0
        while len(terms):
            marks[signature_places(terms, level, n_bits), i] = True
            level += 1
            terms, counts = terms[counts >= 2**level], counts[counts >= 2**level]
        levels = max(levels, level)
    return np.packbits(marks, axis=1), levels, *np.unique(np.concatenate([terms for terms, _ in documents]), return_counts=True)


def build_index(docs: DataFrame) -> DataFrame:
    """Signature blocks of all documents, to be written and searched any number of times.

    Documents with similar numbers of terms share a block, so that their
    signatures can have the same length. Null and empty texts have no terms.
    """
    source = identified(docs, "text")
    kind = source.schema["doc_id"].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(*np.unique(x, return_counts=True), len(x)) for x in term_hashes(batch["text"])]
            entries = np.array([int(np.log2(counts).astype(int).sum()) + len(counts) for _, counts, _ in found], int)
            size_class = np.ceil(np.log2(np.maximum(entries, 8))).astype(int)
            for size in np.unique(size_class):
                n_bits = BITS_PER_TERM << int(size)
                members = np.flatnonzero(size_class == size)
                most = int(np.clip(BLOCK_BITS // n_bits, 8, BLOCK_DOCUMENTS))
                for start in range(0, len(members), most):
                    chosen = members[start : start + most]
                    bits, levels, terms, holders = signature_block([found[i][:2] for i in chosen], n_bits)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([batch["doc_id"].take(pa.array(chosen)).to_pylist()], pa.list_(batch["doc_id"].type)),
                            pa.array([[found[i][2] for i in chosen]], pa.list_(pa.int64())),
                            pa.array([levels], pa.int32()),
                            *(pa.array([x.tobytes()], pa.binary()) for x in (bits, terms, holders.astype(np.int32))),
                        ],
                        ["doc_ids", "sizes", "levels", "slices", "terms", "holders"],
                    )

    columns = f"doc_ids array<{kind}>, sizes array<bigint>, levels int, slices binary, terms binary, holders binary"
    return map_batches(source, index, columns)


@dataclass
class Searches:
    """Search texts as weighted terms, with the size of the collection."""

    terms: list[bytes]
    hashes: np.ndarray
    queries: list[np.ndarray]
    weights: np.ndarray
    documents: int
    all_terms: int

    def norm(self, size):
        """Length of a document relative to the average, in hundredths with a fixed share."""
        return 10 + 90 * size * self.documents // max(self.all_terms, 1)

    def groups(self) -> Iterator[tuple[list[int], np.ndarray]]:
        """Numbers of search texts that are handled together, with all their terms."""
        chosen, terms = [], set()
        for i, query in enumerate(self.queries):
            if chosen and len(terms) + len(query) > TERMS_AT_ONCE:
                yield chosen, np.array(sorted(terms), int)
                chosen, terms = [], set()
            chosen.append(i)
            terms.update(query.tolist())
        yield chosen, np.array(sorted(terms), int)

    def bounds(self, block: dict) -> Iterator[tuple[int, np.ndarray]]:
        """For each search text, an upper bound of the score of every document in a block."""
        sizes = np.array(block["sizes"], np.int64)
        bits = np.frombuffer(block["slices"], np.uint8).reshape(-1, -(-len(sizes) // 8))
        norm = self.norm(sizes)
        for chosen, terms in self.groups():
            best = np.zeros((len(terms), len(sizes)))
            active, holders, reached = np.arange(len(terms)), np.uint8(255), 0
            for level in range(block["levels"]):
                holders = np.bitwise_and.reduce(bits[signature_places(self.hashes[terms[active]], level, len(bits))], axis=0) & holders
                present = holders.any(axis=1)
                active, holders = active[present], holders[present]
                # Fewer occurrences than the next level needs.
                worth = frequency_score(2 ** (level + 1) - 1, norm)
                best[active] += np.unpackbits(holders, axis=1, count=len(sizes)) * (worth - reached)
                reached = worth
            for i in chosen:
                query = self.queries[i]
                yield i, self.weights[query] @ best[np.searchsorted(terms, query)]

    def score(self, text: str | None, queries: list[int]) -> list[int]:
        """Exact scores of one text."""
        counts = Counter(terms_of(text))
        norm = self.norm(counts.total())
        worth = {}
        for term in set().union(*(self.queries[i].tolist() for i in queries)):
            if n := counts[self.terms[term]]:
                worth[term] = int(self.weights[term]) * frequency_score(n, norm)
        return [sum(worth.get(term, 0) for term in self.queries[i].tolist()) for i in queries]


def frequency_score(count, norm):
    return 1_000_000_000 * count // (1000 * count + 8 * norm)


def prepared(index: DataFrame, texts: list[str | None], documents: int, all_terms: int) -> Searches:
    """Weigh the terms of search texts by the number of documents that hold them."""
    own = [sorted(set(terms_of(text))) for text in texts]
    terms = sorted(set().union(*own))
    place = {term: i for i, term in enumerate(terms)}
    hashes = np.array([x[0] for x in term_hashes(pa.array([t.decode() for t in terms], pa.string()))], np.uint64)
    shared = index.sparkSession.sparkContext.broadcast(hashes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for known, holders in zip(batch["terms"], batch["holders"]):
                known, holders = np.frombuffer(known.as_py(), np.uint64), np.frombuffer(holders.as_py(), np.int32)
                if len(known):
                    at = np.minimum(np.searchsorted(known, shared.value), len(known) - 1)
                    totals += np.where(known[at] == shared.value, holders[at], 0)
        held = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(totals[held])], ["term", "n"])

    counts = map_batches(index.select("terms", "holders"), count, "term bigint, n bigint").groupBy("term").agg(F.sum("n"))
    weights = np.zeros(len(terms))
    for term, n in counts.collect():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))
    queries = [np.array([i for i in (place[t] for t in x) if weights[i]], int) for x in own]
    return Searches(terms, hashes, queries, weights, documents, all_terms)


def promising(index: DataFrame, searches: Searches, k: int, least: list[int] | None = None) -> DataFrame:
    """``query, doc_id, bound`` of documents to score exactly.

    These are all whose bound is above zero and at least the query's number in
    ``least``; without ``least``, the ``k`` highest of every task.
    """
    shared = index.sparkSession.sparkContext.broadcast(searches)
    kind = index.schema["doc_ids"].dataType.elementType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = len(shared.value.queries)
        floor = np.ones(n) if least is None else np.maximum(least, 1)
        best: list[list] = [[] for _ in range(n)]
        for batch in batches:
            for block in (row for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist()):
                rows = []
                for i, bound in shared.value.bounds(block):
                    places = np.flatnonzero(bound >= floor[i])
                    if least is None and len(places):
                        places = places[np.argsort(-bound[places], kind="stable")[:k]]
                        best[i] = nsmallest(k, best[i] + [(-bound[p], block["doc_ids"][p]) for p in places])
                        floor[i] = max(1, -best[i][-1][0]) if len(best[i]) == k else 1
                    else:
                        rows += [(i, block["doc_ids"][p], bound[p]) for p in places]
                yield from table(rows)
        yield from table([(i, doc_id, -bound) for i, found in enumerate(best) for bound, doc_id in found])

    def table(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        if rows:
            queries, ids, bounds = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(queries, pa.int32()), pa.array(ids), pa.array(bounds, pa.float64())], ["query", "doc_id", "bound"])

    return map_batches(index.select("doc_ids", "sizes", "levels", "slices"), scan, f"query int, doc_id {kind}, bound double")


def exact_scores(docs: DataFrame, pairs: DataFrame, searches: Searches, k: int) -> DataFrame:
    """``query, doc_id, score`` of the given pairs: in each task the ``k`` best of every query with a score above zero."""
    shared = docs.sparkSession.sparkContext.broadcast(searches)
    pairs = cut_lineage(pairs.select("query", "doc_id").distinct())
    wanted = pairs.groupBy("doc_id").agg(F.collect_list("query").alias("queries"))
    if pairs.count() <= MAX_BROADCAST_PAIRS:
        wanted = F.broadcast(wanted)
    texts = identified(docs, "text").join(wanted, "doc_id").select("doc_id", "text", "queries")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list] = {}
        for batch in batches:
            for doc_id, text, queries in zip(*(batch[name] for name in ("doc_id", "text", "queries"))):
                doc_id, queries = doc_id.as_py(), queries.as_py()
                for query, score in zip(queries, shared.value.score(text.as_py(), queries)):
                    if score > 0:
                        found = best.setdefault(query, [])
                        found.append((-score, doc_id))
                        if len(found) >= 4 * k:
                            best[query] = nsmallest(k, found)
        rows = [(query, doc_id, -score) for query, found in best.items() for score, doc_id in nsmallest(k, found)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["query", "doc_id", "score"])

    return map_batches(texts, rate, f"query bigint, doc_id {kind}, score bigint")


def leading(found: DataFrame, by: str, k: int) -> DataFrame:
    return top_k_per_group(found, ["query"], [F.desc(by), F.asc("doc_id")], k)


def search_pass(index: DataFrame, docs: DataFrame, items: list[tuple], kind: str, totals: tuple[int, int], k: int) -> DataFrame:
    searches = prepared(index, [text for _, text in items], *totals)
    looked_at = FIRST_LOOK * k
    first = leading(promising(index, searches, looked_at), "bound", looked_at)
    least = [0] * len(items)
    for query, score in leading(exact_scores(docs, first, searches, k), "score", k).where(F.col("rank") == k).select("query", "score").collect():
        least[query] = score
    ranked = leading(exact_scores(docs, promising(index, searches, k, least), searches, k), "score", k)
    names = docs.sparkSession.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(items)], f"query bigint, item_id {kind}")
    return cut_lineage(ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))


def search(index: DataFrame, docs: DataFrame, items: DataFrame, k: int = 10, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents for each item's text.

    ``index`` is the written :func:`build_index` of ``docs``. Only documents
    that share a term with the item have a score; equal scores are ranked by
    ``doc_id``. Rows with the same ``item_id`` are one item with the terms of
    all their texts; rows without one are left out, and items without terms
    (null texts included) find nothing. Repeated documents count and are
    returned each time. Terms are counted by 64-bit hashes.

    Items are handled in passes of about ``pass_bytes`` of text each.
    """
    n_terms = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x)
    n_documents = F.size(F.filter("sizes", lambda x: x > 0))
    totals = tuple(x or 0 for x in index.agg(F.sum(n_documents), F.sum(n_terms)).first())
    known = items.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(F.array_join(F.collect_set("text"), " ").alias("text"))
    n_passes = 1 + (known.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // pass_bytes
    kind = items.schema["item_id"].dataType.simpleString()
    found = items.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score bigint")
    for i in range(n_passes):
        part = known.where(F.pmod(F.xxhash64("item_id"), F.lit(n_passes)) == i).orderBy("item_id").collect()
        if part:
            found = found.union(search_pass(index, docs, [tuple(r) for r in part], kind, totals, k))
    return found
