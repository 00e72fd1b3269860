"""Token encoding, planes and packing: round trips and bounds."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from trifold.llm.packing import fill_sequences, pack, token_pieces
from trifold.llm.token_planes import from_planes, read_tokens, to_planes, write_tokens
from trifold.llm.tokens import encoder

from text_tables import any_documents, documents, made_up_texts, no_documents, odd_documents, texts_of, tokenizer_file


def plain_ids(tokenizer_file: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_encoding_by_word_equals_encoding_whole_texts(tokenizer_file):
    texts = made_up_texts() + ["it's  <|endoftext|> 3.14", "a<|endoftext|>b c", "a\n b", "a \nb", "a\n\n  b", "tail \n", " \n\n x", "\r\n a \r\n"]
    found = [ids.tolist() for ids in encoder(tokenizer_file).encode(pa.array(texts))]
    assert found == plain_ids(tokenizer_file, texts)


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.text(alphabet="ab,.'s1é 　\x1c\x85 \n\t\r", max_size=12), max_size=6))
def test_encoding_of_any_white_space(tokenizer_file, texts):
    found = [ids.tolist() for ids in encoder(tokenizer_file).encode(pa.array(texts, pa.string()))]
    assert found == plain_ids(tokenizer_file, texts)


@pytest.mark.parametrize("bits", [False, True])
@pytest.mark.parametrize("n", [1, 7, 8, 1000])
def test_planes_round_trip(bits, n):
    ids = np.random.default_rng(n).integers(0, 1 << 32, n, dtype=np.uint32)
    planes = to_planes(ids, bits)
    assert len(planes) == (32 if bits else 4)
    assert from_planes(planes, n).tolist() == ids.tolist()


@pytest.mark.parametrize("bits", [False, True])
def test_written_tokens_are_read_back(spark, any_documents, tokenizer_file, scratch_dir, monkeypatch, bits):
    path = f"{scratch_dir}/tokens-{random.random()}"
    write_tokens(any_documents, path, tokenizer_file, end_id=2, bits=bits)
    texts = texts_of(any_documents)
    order = sorted(texts)
    ids = [x + [2] for x in plain_ids(tokenizer_file, [texts[i] for i in order])]
    starts = accumulate([0] + [len(x) for x in ids[:-1]])
    found = {r.doc_id: (r.start, r.n_tokens, bytes(r.ids)) for r in read_tokens(spark, path).collect()}
    assert found == {i: (s, len(x), np.array(x, "<u4").tobytes()) for i, s, x in zip(order, starts, ids)}


def test_no_tokens(spark, no_documents, tokenizer_file, scratch_dir):
    write_tokens(no_documents, f"{scratch_dir}/no-tokens", tokenizer_file, end_id=2)
    assert read_tokens(spark, f"{scratch_dir}/no-tokens").collect() == []
    assert pack(token_pieces(no_documents, tokenizer_file, 2, 64), 64, ["doc_id", "piece"]).collect() == []


@pytest.mark.parametrize("capacity", [16, 1024])
def test_packed_pieces_fill_sequences_without_gaps(any_documents, tokenizer_file, capacity):
    pieces = token_pieces(any_documents, tokenizer_file, end_id=2, capacity=capacity)
    rows = pack(pieces, capacity, ["doc_id", "piece"]).collect()
    texts = texts_of(any_documents)
    order = sorted(texts)
    joined = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(joined[r.doc_id]) and r.length == len(r.ids) // 4
        assert r.piece == 0 or r.length == capacity
        joined[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert joined == {i: x + [2] for i, x in zip(order, plain_ids(tokenizer_file, [texts[i] for i in order]))}
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for members in sequences.values():
        ends = [0]
        for offset, length in sorted(members):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= capacity
    least = -(-sum(r.length for r in rows) // capacity)
    assert len(sequences) <= least * 1.01 + 1


def fewest(lengths: tuple[int, ...], capacity: int) -> int:
    """The smallest number of sequences, trying every placement."""
    best = len(lengths)

    def place(rest, gaps):
        nonlocal best
        if len(gaps) >= best:
            return
        if not rest:
            best = len(gaps)
            return
        for i, gap in enumerate(gaps):
            if gap >= rest[0] and gap not in gaps[:i]:
                place(rest[1:], [*gaps[:i], gap - rest[0], *gaps[i + 1 :]])
        place(rest[1:], [*gaps, capacity - rest[0]])

    place(sorted(lengths, reverse=True), [])
    return best


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=9))
def test_few_pieces_are_packed_best(lengths):
    fillings = fill_sequences(Counter(lengths), 20)
    used = Counter()
    for filling, copies in fillings:
        assert sum(filling) <= 20 and copies > 0
        for length in filling:
            used[length] += copies
    assert used == Counter(lengths)
    assert sum(copies for _, copies in fillings) == fewest(tuple(lengths), 20)


def test_packing_effort_does_not_grow_with_the_number_of_pieces():
    counts = {length: 10**9 + length * 7919 % 1000 for length in range(1, 1025)}
    fillings = fill_sequences(counts, 1024)
    sequences = sum(n for _, n in fillings)
    assert len(fillings) < 5000
    assert sequences <= 1.001 * max(sum(k * n for k, n in counts.items()) / 1024, sum(n for k, n in counts.items() if k > 512))


def test_lengths_that_cannot_fit_are_refused(spark):
    pieces = spark.createDataFrame([(1, 0, 9)], "doc_id bigint, piece int, length bigint")
    with pytest.raises(ValueError):
        pack(pieces, 8, ["doc_id", "piece"])
