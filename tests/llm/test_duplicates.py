"""Duplicate detection and removal against brute-force versions."""

from __future__ import annotations

import re
from collections import defaultdict

import xxhash

from trifold.llm.components import connected_components
from trifold.llm.exact_dedup import CHUNK, exact_duplicates
from trifold.llm.line_dedup import boilerplate_lines, remove_boilerplate
from trifold.llm.simhash import fingerprint, near_duplicates, near_links
from trifold.llm.substring_dedup import remove_repeated_passages

from text_tables import CLASHING, DOCUMENTS, any_documents, documents, no_documents, odd_documents, texts_of, made_up_texts

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def slow_fingerprint(text: str | None, n: int) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = [w for w in SPACE.split(lowered) if w]
    if not words:
        return 0
    votes = [xxhash.xxh64_intdigest(" ".join(words[i : i + n]).encode(), 42) for i in range(max(1, len(words) - n + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in votes) > len(votes))


def components(nodes: list, linked) -> dict:
    root = {a: a for a in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def test_near_duplicates_match_all_pairs(any_documents):
    prints = {i: slow_fingerprint(t, 3) for i, t in texts_of(any_documents).items()}
    ids = sorted(prints)
    linked = [(a, b) for a in ids for b in ids if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    root = components(ids, linked)
    found = near_duplicates(any_documents, words=3, max_bits=2).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == root
    assert len(found) == len(ids) > len(set(root.values()))


def test_links_reach_exactly_the_given_distance(spark):
    prints = [0, 1, 3, 7, 1 << 63, (1 << 63) + 15, 0xFFFF, 0xFFFF ^ 0b1000100010001, 0x0F0F << 20, (0x0F0F << 20) ^ (3 << 40)]
    signed = [p - (p >> 63 << 64) for p in prints]
    df = spark.createDataFrame([(p,) for p in signed], "fingerprint bigint")
    for bits in range(4):
        links = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= bits]
        found = [(r.a, r.b) for r in near_links(df, bits).collect()]
        assert components(signed, found) == components(signed, links)
        assert all(((a ^ b) % 2**64).bit_count() <= bits for a, b in found)


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(200)]
    star = [(1000, 1000 + i) for i in range(1, 300)] + [(5000, 5000)]
    found = connected_components(spark.createDataFrame(chain + star, "x bigint, y bigint"), "x", "y").collect()
    assert {r.node: r.root for r in found} == {i: 0 for i in range(1, 201)} | {1000 + i: 1000 for i in range(1, 300)}


def test_fingerprint_of_many_words():
    text = " ".join(f"w{i % 700} B{i % 11}" for i in range(3000))
    assert fingerprint(text, 3) % 2**64 == slow_fingerprint(text, 3)


def test_exact_duplicates_match_grouping_by_text(any_documents):
    texts = {i: t or "" for i, t in texts_of(any_documents).items()}
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[SPACE.sub("", t)].append(i)
    expected = {}
    for members in groups.values():
        keep = min(members, key=lambda i: (-len(texts[i]), i))
        expected |= {i: (keep, len(members), i == keep) for i in members}
    found = exact_duplicates(any_documents).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == expected
    assert len(found) == len(expected)


def test_moved_passages_are_cut_alike():
    text = "".join(t for t in made_up_texts() if t)
    text = re.sub(r"\s", "", text)
    before, after = re.findall(CHUNK, text), re.findall(CHUNK, "x" * 500 + text)
    assert len(before) > 50 and len(set(before) & set(after)) >= len(set(before)) - 1


def test_texts_that_differ_in_chunk_order_are_kept(spark):
    chunks = re.findall(CHUNK, "".join(f"sentence{i}bab" for i in range(90)))
    assert len(chunks) == 90
    rows = [(1, "".join(chunks[:3]), "", "", 0), (2, "".join([chunks[1], chunks[0], chunks[2]]), "", "", 0)]
    assert all(r.kept for r in exact_duplicates(spark.createDataFrame(rows, DOCUMENTS)).collect())


def test_texts_with_equal_chunk_hashes_are_told_apart(spark, monkeypatch):
    from pyspark.sql import functions as F

    from trifold.llm import exact_dedup

    # A hash of two values makes different chunks clash.
    def weak(c):
        return F.pmod(F.length(c), F.lit(2)).cast("long")

    monkeypatch.setattr(exact_dedup, "chunk_hash", weak)
    rows = [(i, t, "", "", 0) for i, t in enumerate(["aa", "a a", "bb", "b", "c", "b ", None, "dddd"])]
    found = exact_dedup.exact_duplicates(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert {r.doc_id: r.keep_id for r in found} == {0: 1, 1: 1, 2: 2, 3: 5, 4: 4, 5: 5, 6: 6, 7: 7}


def test_repeated_passages_match_a_word_by_word_version(any_documents):
    texts = texts_of(any_documents)
    seen, expected = set(), {}
    for i in sorted(texts):
        words = [w for w in SPACE.split(texts[i] or "") if w]
        drop = set()
        for start in range(len(words) - 19):
            window = tuple(words[start : start + 20])
            if window in seen:
                drop.update(range(start, start + 20))
            seen.add(window)
        expected[i] = (len(words), len(drop), " ".join(w for j, w in enumerate(words) if j not in drop))
    found = remove_repeated_passages(any_documents).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == expected
    assert sum(r.n_removed for r in found) > 0 and len(found) == len(texts)


BLANKS = " \t\r\x0b\x0c"


def test_boilerplate_with_other_line_ends_is_the_same(spark):
    rows = [(i, f"own {i}" + end + "\tWe use cookies" + end + "last" * i, "en", f"site{i}", 0) for i in range(12) for end in ["\r\n" if i % 2 else "\n"]]
    found = {r.doc_id: r.text for r in remove_boilerplate(spark.createDataFrame(rows, DOCUMENTS), min_sites=10).collect()}
    assert found == {i: f"own {i}" + ("\r\n" if i % 2 else "\n") + "last" * i for i in range(12)}


def test_boilerplate_matches_exact_site_counts(any_documents):
    rows = any_documents.select("doc_id", "text", "source").collect()
    sites = defaultdict(set)
    for r in rows:
        for line in (r.text or "").split("\n"):
            sites[line.strip(BLANKS)].add(r.source)

    def keep(line: str) -> bool:
        return not line.strip(BLANKS) or len(sites[line.strip(BLANKS)]) < 4

    expected = {r.doc_id: None if r.text is None else "\n".join(filter(keep, r.text.split("\n"))) for r in rows}
    found = remove_boilerplate(any_documents, min_sites=4).collect()
    assert {r.doc_id: r.text for r in found} == expected
    assert sum(r.n_removed for r in found) > 0


def test_site_counts_near_the_threshold_are_exact(spark):
    lines = [(f"s{s}", line) for line in range(190, 211) for s in range(line)] + [(None, 5), ("s1", 5)]
    df = spark.createDataFrame(lines, "site string, line bigint")
    found = {r.line for r in boilerplate_lines(df, min_sites=200, lg_registers=6).collect()}
    assert found == set(range(200, 211))


def test_rows_given_twice_and_rows_without_an_id(spark):
    text = " ".join(f"word{i}" for i in range(30))
    extra = ("x", "y", 1, "z", 2)
    rows = [(1, text, None, None, None, *extra)] * 2 + [(None, text, "en", "s", 1, *extra), (2, text, None, "s", 1, *extra)]
    df = spark.createDataFrame(rows, DOCUMENTS + CLASHING)
    assert sorted((r.doc_id, r.component_id) for r in near_duplicates(df).collect()) == [(1, 1), (1, 1), (2, 1)]
    assert sorted((r.doc_id, r.keep_id) for r in exact_duplicates(df).collect()) == [(1, 1), (1, 1), (2, 1)]
    assert sorted((r.doc_id, r.n_removed) for r in remove_repeated_passages(df).collect()) == [(1, 0), (1, 0), (2, 30)]
    assert sorted(r.doc_id for r in remove_boilerplate(df).collect()) == [1, 1, 2]


def test_empty_tables(no_documents):
    for operation in (near_duplicates, exact_duplicates, remove_repeated_passages, remove_boilerplate):
        assert operation(no_documents).collect() == []
