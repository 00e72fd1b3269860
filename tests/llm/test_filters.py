"""Contamination, licences, toxicity and sharding."""

from __future__ import annotations

import random
import re
import textwrap
from collections import Counter

import pytest

from trifold.llm.decontamination import benchmark_overlap
from trifold.llm.licences import scan_licences
from trifold.llm.licence_templates import TEMPLATES
from trifold.llm.sharding import extra_walks, permuted, shard_rows
from trifold.llm.toxicity import fit, scored, without_toxic

from text_tables import DOCUMENTS, any_documents, documents, odd_documents, texts_of


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


@pytest.mark.parametrize("pass_bytes", [10**9, 2000])
def test_benchmark_overlap_matches_trying_every_window(spark, any_documents, pass_bytes):
    rng = random.Random(3)
    texts = texts_of(any_documents)
    items = {"e": "", "n": None, "p": "?!", "short": "the of", "one": "xylophone"}
    for i, text in enumerate(rng.sample([t for t in texts.values() if t and len(t) > 300], 12)):
        start = rng.randrange(len(text) // 2)
        items[f"i{i}"] = text[start : start + rng.choice([30, 150, 250])].upper().replace(" ", " - ")
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    windows = {}
    for name, text in items.items():
        words = words_of(text)
        n = min(13, len(words))
        windows[name] = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set()
    expected = {}
    for doc_id, text in texts.items():
        words, hit, found = words_of(text), set(), set()
        for name, own in windows.items():
            n = len(next(iter(own), ()))
            for i in range(len(words) - n + 1) if own else ():
                if tuple(words[i : i + n]) in own:
                    hit.update(range(i, i + n))
                    found.add(name)
        expected[doc_id] = (len(words), len(hit), sorted(found), len(hit) > 0 and 20 * len(hit) >= len(words))
    rows = benchmark_overlap(any_documents, benchmark, pass_bytes).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in rows} == expected
    assert any(r.contaminated for r in rows) and len(rows) == len(texts)


def test_an_empty_benchmark_hits_nothing(spark, odd_documents):
    nothing = spark.createDataFrame([], "item_id int, text string")
    assert not benchmark_overlap(odd_documents, nothing).where("n_hit > 0 or contaminated").count()


@pytest.mark.parametrize("pass_bytes", [10**9, 100])
def test_every_row_has_its_own_overlap(spark, pass_bytes):
    copied = " ".join(f"word{i}" for i in map("abcdefghijklmnop".__getitem__, range(15)))
    rows = [(1, copied), (1, copied), (1, "clean text"), (2, None), (2, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], DOCUMENTS)
    benchmark = spark.createDataFrame([(i, f"{copied} {i * 'x'}") for i in range(1, 9)], "item_id int, text string")
    found = [(r.doc_id, r.n_words, r.n_hit, len(r["items"])) for r in benchmark_overlap(docs, benchmark, pass_bytes).collect()]
    assert sorted(found) == [(1, 2, 0, 0), (1, 15, 15, 8), (1, 15, 15, 8), (2, 0, 0, 0), (2, 0, 0, 0)]


def pair_set(text):
    words = words_of(text)
    return set(zip(words, words[1:]))


def test_licences_match_comparing_every_template(spark):
    notice = TEMPLATES["MIT"][2]
    texts = [
        None, "", "license", "Released under the MIT License", "intro\n\n" + notice + "\n\nend", notice.replace("granted", "given"),
        "Licensed under the Apache License, Version 2.0.\r\nLicensed under the Apache License, Version 2.0.",
        "This work is licensed under the GNU General Public License, version 3.", "The museum is licensed under a 2.0 version of the rules.",
    ]
    rows = [(i, t, "en", "s", 0) for i, t in enumerate(texts)]
    expected = set()
    for i, text in enumerate(texts):
        clean = (text or "").replace("\r", "")
        for passage in {*clean.split("\n"), *re.split(r"\n[ \t]*\n", clean)}:
            own = pair_set(passage)
            scores = [
                (-2 * len(own & pair_set(t)) / (len(own) + len(pair_set(t))), name) for name, ts in TEMPLATES.items() for t in ts
            ]
            if own and -min(scores)[0] >= 0.8:
                expected.add((i, passage, min(scores)[1], round(-min(scores)[0], 9)))
    found = scan_licences(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert {(r.doc_id, r.passage, r.licence, round(r.similarity, 9)) for r in found} == expected
    assert len(found) == len(expected) >= 5


def licences_in(spark, texts):
    found = scan_licences(spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate(texts)], DOCUMENTS)).collect()
    return sorted((r.doc_id, r.licence) for r in found), {r.passage for r in found}


def commented(paragraphs, mark):
    """Paragraphs of a source file's header, wrapped and with a comment mark before every line."""
    return f"\n{mark}\n".join("\n".join(f"{mark} {line}" for line in textwrap.wrap(" ".join(p.split()), 70)) for p in paragraphs)


def test_licences_in_comments_and_inside_longer_lines(spark):
    mit = "/*\n" + commented(["Copyright (c) 2020 A. Person", *TEMPLATES["MIT"][2:]], " *") + "\n */\nint main() {}"
    gpl = commented(["A made-up tool.", TEMPLATES["GPL-3.0"][1], "It is given without any promise."], "#")
    inline = "Some words come first. Released under the MIT License. Then the text goes on, about other things."
    twice = inline + " It also holds data: Licensed under CC BY-SA 4.0. That is all."
    found, passages = licences_in(spark, [mit, gpl, inline, twice])
    assert found == [(0, "MIT"), (0, "MIT"), (1, "GPL-3.0"), (2, "MIT"), (3, "CC-BY-SA-4.0"), (3, "MIT")]
    assert {"Released under the MIT License.", "Licensed under CC BY-SA 4.0."} <= passages


def test_every_licence_notice_is_its_own(spark):
    notices = [(name, notice) for name, own in TEMPLATES.items() for notice in own]
    found, _ = licences_in(spark, [" ".join(notice.split()) for _, notice in notices])
    assert found == [(i, name) for i, (name, _) in enumerate(notices)]
    assert {"LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "CC0-1.0", "EPL-2.0", "Zlib"} <= set(TEMPLATES)


@pytest.fixture(scope="module")
def insults(spark):
    """Made-up texts: an insult is toxic only next to the mention of a group."""
    rng = random.Random(8)
    filler = [f"{a}{b}word" for a in "abcdefgh" for b in "klmnop"]
    rows, labels = [], []
    for i in range(1600):
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        words = rng.choices(filler, k=12) + ["grobian"] * insult + ["neighbours"] * group
        rng.shuffle(words)
        rows.append((i, " ".join(words), "en", "s", 0))
        labels.append((i, int(insult and group)))
    rows += [(5000, None, None, None, None), (5001, "", "en", "s", 0), (None, "aaword", "en", "s", 0)]
    return spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame([*labels, (5001, None), (9999, 1)], "doc_id bigint, toxic int")


def test_toxicity_learns_pairs_of_terms(insults):
    docs, labels = insults
    model = fit(docs, labels.where("doc_id % 4 != 0"))
    rows = scored(docs, model).join(labels, "doc_id").where("doc_id % 4 = 0 and toxic is not null").collect()
    right = sum((r.score >= 0.5) == bool(r.toxic) for r in rows) / len(rows)
    assert right > 0.97
    scores = scored(docs, model).collect()
    assert len(scores) == docs.count() and all(0 <= r.score <= 1 for r in scores)
    kept = without_toxic(docs, model)
    assert kept.columns == docs.columns
    assert kept.count() == sum(r.score < 0.5 for r in scores)


def test_toxicity_learns_what_a_common_word_adds(spark):
    """Made-up texts: one word is toxic only next to a common mention, another one always."""
    rng = random.Random(3)
    filler = [a + b + c for a in "bdfgk" for b in "aeiou" for c in ("lm", "rt", "sp", "nk")]
    rows, kinds = [], {}
    for i in range(16_000):
        mention, insult, always = rng.random() < 0.1, rng.random() < 0.03, rng.random() < 0.05
        words = rng.choices(filler, k=12) + ["neighbours"] * mention + ["grobian"] * insult + ["vile"] * always
        rows.append((i, " ".join(words), "en", "s", 0))
        kinds[i] = (mention, insult, always)
    docs = spark.createDataFrame(rows, DOCUMENTS).repartition(4)
    labels = spark.createDataFrame([(i, int(a or (m and g))) for i, (m, g, a) in kinds.items()], "doc_id bigint, toxic int")
    scores = {r.doc_id: r.score for r in scored(docs, fit(docs, labels.where("doc_id % 4 != 0"))).where("doc_id % 4 = 0").collect()}
    pairs = [s >= 0.5 for i, s in scores.items() if kinds[i] == (True, True, False)]
    alone = [s >= 0.5 for i, s in scores.items() if kinds[i] in ((True, False, False), (False, True, False))]
    assert len(pairs) > 5 and sum(pairs) >= 0.9 * len(pairs)
    assert sum(alone) <= 0.01 * len(alone)


def test_toxicity_without_labels_of_both_kinds(insults):
    docs, labels = insults
    assert fit(docs, labels.where("toxic = 1")) is None is fit(docs, labels.limit(0))
    assert without_toxic(docs, None).count() == docs.count()


@pytest.mark.parametrize("n", [0, 1, 2, 23, 24, 25, 1000])
def test_shards_are_even_and_complete(spark, n):
    rows = shard_rows(spark.range(n).withColumnRenamed("id", "doc_id").repartition(3), ["doc_id"], 24).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == n and set(sizes) <= set(range(24))
    assert not n or max(sizes.values()) - min(sizes.get(i, 0) for i in range(24)) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(size))


def test_shards_do_not_depend_on_partitions_and_change_with_the_seed(spark):
    def order(partitions, seed):
        df = spark.range(500).withColumnRenamed("id", "doc_id").repartition(partitions)
        return {r.doc_id: (r.shard, r.slot) for r in shard_rows(df, ["doc_id"], 7, seed).collect()}

    assert order(1, 0) == order(6, 0) != order(6, 1)


@pytest.mark.parametrize("n", [1, 3, 17, 1001, 99_991])
def test_the_permutation_is_one_to_one(spark, n):
    from pyspark.sql import functions as F

    from trifold.llm.sharding import grid

    size = grid(n)[0] * grid(n)[1]
    assert n <= size <= n + n**0.5 + 1
    moved = spark.range(size).select(permuted(F.col("id"), n, 3).alias("x"))
    assert moved.distinct().count() == size and extra_walks(spark, n, 3) >= 0
    assert moved.agg(F.min("x"), F.max("x")).first() == (0, size - 1)


def test_rows_with_null_keys_and_repeated_rows_get_places(spark):
    df = spark.createDataFrame([(None,), (None,), (4,), (4,), (4,)], "doc_id bigint")
    assert sorted((r.shard, r.slot) for r in shard_rows(df, ["doc_id"], 2).collect()) == [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1)]
