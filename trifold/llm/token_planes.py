"""Token ids stored as compressed bit or byte planes.

All ids of a table are written in ascending ``doc_id`` order. Ids are cut into
blocks of fixed size; a block is transposed, so that the first bytes (or bits)
of all its ids lie together, then the second ones, and each such plane is
compressed with zstandard. High planes hardly vary and nearly vanish.

Blocks are kept in the rows of a parquet table, whose writer commits whole or
not at all. A row, or segment, holds complete documents, their ids and sizes
(the index) and the planes of its blocks, so any document can be read by
opening one segment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trifold.llm.tables import identified
from trifold.llm.tokens import encoder
from trifold.llm.workers import map_batches

BLOCK_IDS = 1 << 16
SEGMENT_IDS = 1 << 20
LEVEL = 3


def to_planes(ids: np.ndarray, bits: bool) -> list[bytes]:
    """The byte (or bit) planes of 32-bit ids, lowest byte first."""
    columns = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits:
        return [p.tobytes() for p in np.packbits(np.unpackbits(columns, axis=1).T, axis=1)]
    return [p.tobytes() for p in np.ascontiguousarray(columns.T)]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The ``n`` ids of which :func:`to_planes` made these planes."""
    stacked = np.frombuffer(b"".join(planes), np.uint8).reshape(len(planes), -1)
    if len(planes) == 32:
        stacked = np.packbits(np.unpackbits(stacked, axis=1, count=n), axis=0)
    return np.ascontiguousarray(stacked.T).view("<u4").ravel()


def _segment(part: int, first: int, doc_ids: list, documents: list[np.ndarray], bits: bool) -> dict:
    ids = np.concatenate(documents)
    press = zstandard.ZstdCompressor(level=LEVEL).compress
    planes = [press(p) for i in range(0, len(ids), BLOCK_IDS) for p in to_planes(ids[i : i + BLOCK_IDS], bits)]
    return {
        "part": part, "first_id": first, "n_ids": len(ids), "doc_ids": doc_ids,
        "n_tokens": [len(d) for d in documents], "planes": planes,
    }


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, bits: bool = False) -> None:
    """Encode every text, end it with ``end_id`` and write all ids to the new folder ``path``.

    A null text has just its end id. ``bits`` stores 32 bit planes per block
    instead of 4 byte planes.
    """
    source = identified(docs, "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    kind = source.schema["doc_id"].dataType.simpleString()
    schema = f"part int, first_id bigint, n_ids bigint, doc_ids array<{kind}>, n_tokens array<bigint>, planes array<binary>"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ending = np.array([end_id], np.uint32)
        part, first, size, doc_ids, documents, arrow = 0, 0, 0, [], [], None
        for batch in batches:
            arrow = arrow or pa.schema([
                ("part", pa.int32()), ("first_id", pa.int64()), ("n_ids", pa.int64()),
                ("doc_ids", pa.list_(batch["doc_id"].type)), ("n_tokens", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary())),
            ])
            for doc_id, p, ids in zip(batch["doc_id"].to_pylist(), batch["part"].to_pylist(), encoder(tokenizer).encode(batch["text"])):
                part = p
                doc_ids.append(doc_id)
                documents.append(np.concatenate((ids, ending)))
                size += len(ids) + 1
                if size >= SEGMENT_IDS:
                    yield pa.RecordBatch.from_pylist([_segment(part, first, doc_ids, documents, bits)], arrow)
                    first, size, doc_ids, documents = first + size, 0, [], []
        if documents:
            yield pa.RecordBatch.from_pylist([_segment(part, first, doc_ids, documents, bits)], arrow)

    segments = map_batches(source.withColumn("part", F.spark_partition_id()), write, schema)
    segments.write.option("compression", "uncompressed").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids``: every document's ids, read from its planes.

    ``start`` counts the ids of all documents before it and ``ids`` holds
    little-endian unsigned 32-bit numbers.
    """
    segments = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per written partition.
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start")
    )
    kind = segments.schema["doc_ids"].dataType.elementType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpress = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for row in range(len(batch)):
                n, planes = batch["n_ids"][row].as_py(), batch["planes"][row].as_py()
                each = len(planes) // -(-n // BLOCK_IDS)
                blocks = [
                    from_planes([unpress(p) for p in planes[i * each : (i + 1) * each]], min(BLOCK_IDS, n - i * BLOCK_IDS))
                    for i in range(len(planes) // each)
                ]
                ids = np.concatenate(blocks).tobytes()
                sizes = batch["n_tokens"].take([row]).flatten()
                ends = np.cumsum(sizes.to_numpy())
                starts = ends - sizes.to_numpy()
                texts = pa.array([ids[4 * s : 4 * e] for s, e in zip(starts.tolist(), ends.tolist())], pa.binary())
                doc_ids = batch["doc_ids"].take([row]).flatten()
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.array(starts + batch["start"][row].as_py()), sizes, texts], ["doc_id", "start", "n_tokens", "ids"]
                )

    placed = segments.join(F.broadcast(parts), "part").select(
        (F.col("part_start") + F.col("first_id")).alias("start"), "n_ids", "doc_ids", "n_tokens", "planes"
    )
    return map_batches(placed, read, f"doc_id {kind}, start bigint, n_tokens bigint, ids binary")
