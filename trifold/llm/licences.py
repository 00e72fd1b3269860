"""Licence notices found by comparing passages with licence templates.

Passages are single lines and blocks of consecutive lines with words, so a
comment line that only holds its mark ends a block. A passage and a template
are alike when the Dice coefficient of their sets of word pairs is high.
Notices inside longer text are found by comparing every template with as many
consecutive words of a block, wherever the two share one of a few telling pairs.

As that coefficient can't exceed a bound set by the two sets' sizes, each
template is only compared with lines and blocks of a fitting size, and the sizes
are matched before any word pairs are compared. Text that lacks all telling
words of every template is left out before it is even split into words.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trifold.llm.licence_templates import TEMPLATES
from trifold.llm.tables import identified
from trifold.session import cut_lineage

MIN_SIMILARITY = 0.8
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# One character between words, in text that is not lower-cased.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def words_of(text: Column) -> Column:
    """Words in order, lower-cased and without punctuation."""
    return F.array_remove(F.split(F.lower(text), NOT_WORD), "")


def neighbours(words: Column) -> Column:
    """Pairs of neighbouring words, in order."""
    n = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, n), F.slice(words, 2, n), lambda a, b: F.concat_ws(" ", a, b))


def word_pairs(words: Column) -> Column:
    """Distinct pairs of neighbouring words."""
    return F.array_distinct(neighbours(words))


def blocks_of(text: Column) -> Column:
    """Runs of lines that each hold a word."""
    emptied = F.regexp_replace(text, rf"(?md)^[{GAP}&&[^\n]]++$", "")
    return F.split(F.btrim(emptied, F.lit("\n")), r"\n\n+")


def templates_by_size(docs: DataFrame, templates: dict[str, list[str]], similarity: float) -> DataFrame:
    """``n_pairs, licence, template_pairs``: every template under each passage size it can match."""
    rows = [(name, notice) for name, notices in templates.items() for notice in notices]
    pairs = docs.sparkSession.createDataFrame(rows, "licence string, notice string").select(
        "licence", word_pairs(words_of(F.col("notice"))).alias("template_pairs")
    )
    size = F.size("template_pairs")
    low = F.ceil(size * F.lit(similarity / (2 - similarity)) - 1e-9).cast("int")
    high = F.floor(size * F.lit((2 - similarity) / similarity) + 1e-9).cast("int")
    return pairs.where(size > 0).select(F.explode(F.sequence(low, high)).alias("n_pairs"), "licence", "template_pairs")


def telling_words(template_pairs: list[list[str]], similarity: float) -> list[str]:
    """Words of which every passage similar to a template holds at least one.

    A passage can only be similar while it lacks few of the template's pairs.
    Each template gives its longest words, until more pairs than that would be
    missing from a text without them. Longer words are rarer in other texts.
    """
    chosen: set[str] = set()
    for pairs in template_pairs:
        may_lack = len(pairs) * (2 - 2 * similarity) / (2 - similarity) + 1e-9
        left = [pair.split(" ") for pair in pairs]
        for word in sorted(dict.fromkeys(w for pair in left for w in pair), key=lambda w: (w not in chosen, -len(w))):
            if len(pairs) - len(left) > may_lack:
                break
            chosen.add(word)
            left = [pair for pair in left if word not in pair]
    return sorted(chosen)


def holds_any(text: Column, words: list[str]) -> Column:
    """Whether the lower-cased text, made once for all words, contains one of them."""
    return F.exists(F.array(F.lower(text)), lambda low: reduce(or_, [low.contains(w) for w in words], F.lit(False)))


def telling_pairs(templates: dict[str, list[str]], similarity: float) -> list[tuple[str, str, list[str], int]]:
    """``pair, licence, template_pairs, n``: pairs of which all text similar to a template of ``n`` pairs holds one."""
    rows = []
    for licence, notices in templates.items():
        for notice in notices:
            words = [w for w in re.split(NOT_WORD, notice.lower()) if w]
            pairs = [" ".join(p) for p in zip(words, words[1:])]
            distinct = sorted(set(pairs), key=lambda p: (-len(p), p))
            may_lack = len(distinct) * (2 - 2 * similarity) / (2 - similarity) + 1e-9
            rows += [(pair, licence, distinct, len(pairs)) for pair in distinct[: int(may_lack) + 1]]
    return rows


def notices_within(blocks: DataFrame, templates: dict[str, list[str]], similarity: float) -> DataFrame:
    """``doc_id, passage, licence, similarity``: notices anywhere in the ``passage`` of ``blocks``.

    Of overlapping finds the one that shares the most pairs with its template
    stays (ties: the most similar, then the first by name).
    """
    telling = telling_pairs(templates, similarity)
    if not telling:
        return blocks.select("doc_id", "passage", F.lit("").alias("licence"), F.lit(0.0).alias("similarity")).limit(0)
    reach = max(n for *_, n in telling)
    known = blocks.sparkSession.createDataFrame(telling, "pair string, licence string, template_pairs array<string>, n int")
    # Every piece is a word with what follows it, up to the next word.
    pieces = F.split(F.regexp_replace("passage", f"^{GAP}+", ""), f"(?<={GAP})(?!{GAP}|$)")
    keys = sorted({pair for pair, *_ in telling})
    marked = F.filter(F.transform("pairs", lambda p, i: F.struct(p.alias("pair"), i.alias("at"))), lambda x: x["pair"].isin(keys))
    first = F.greatest(F.col("mark.at") - reach + 1, F.lit(0))
    marks = (
        blocks.withColumn("pairs", neighbours(words_of(F.col("passage"))))
        .where(F.arrays_overlap("pairs", F.array(*map(F.lit, keys))))
        .withColumn("block", F.xxhash64("passage")).withColumn("marks", marked).withColumn("pieces", pieces)
        .select("doc_id", "block", F.explode(F.transform("marks", lambda m: F.struct(
            m["pair"].alias("pair"), m["at"].alias("at"),
            F.slice("pairs", F.greatest(m["at"] - reach + 2, F.lit(1)), 2 * reach).alias("pairs"),
            F.slice("pieces", F.greatest(m["at"] - reach + 2, F.lit(1)), 2 * reach + 1).alias("pieces"),
        ))).alias("mark"))
        .select("doc_id", "block", "mark.*", first.alias("first"))
    )
    near = marks.join(F.broadcast(known), "pair").where(
        F.size(F.array_intersect("pairs", "template_pairs")) >= F.size("template_pairs") * (similarity / (2 - similarity)) - 1e-9
    )

    def compared(start: Column) -> Column:
        own = F.array_distinct(F.slice("pairs", start + 1, F.col("n")))
        shared = F.size(F.array_intersect(own, F.col("template_pairs")))
        return F.struct(
            shared.alias("shared"), (2 * shared / (F.size(own) + F.size("template_pairs"))).alias("similarity"), (-start).alias("start")
        )

    # Windows that hold the mark and lie inside the block.
    last = F.least(F.col("at") - F.col("first"), F.greatest(F.size("pairs") - F.col("n"), F.lit(0)))
    starts = F.sequence(F.least(F.greatest(F.col("at") - F.col("first") - F.col("n") + 1, F.lit(0)), last), last)
    alike = F.filter(F.transform(starts, compared), lambda w: w["similarity"] >= similarity)
    found = near.withColumn("best", F.array_max(alike)).where(F.col("best").isNotNull())
    text = F.array_join(F.slice("pieces", 1 - F.col("best.start"), F.col("n") + 1), "")
    begin = F.col("first") - F.col("best.start")
    hit = F.struct(
        (-F.col("best.shared")).alias("rank"), (-F.col("best.similarity")).alias("distance"), "licence",
        begin.alias("begin"), (begin + F.col("n")).alias("end"), F.regexp_replace(text, rf"\s{GAP}*$", "").alias("passage"),
    )
    hits = found.groupBy("doc_id", "block").agg(F.array_sort(F.collect_set(hit)).alias("hits"))
    apart = F.aggregate(
        "hits", F.slice("hits", 1, 0),
        lambda kept, x: F.when(F.exists(kept, lambda k: (k["begin"] <= x["end"]) & (x["begin"] <= k["end"])), kept)
        .otherwise(F.concat(kept, F.array(x))),
    )
    return hits.select("doc_id", F.explode(apart).alias("hit")).select(
        "doc_id", "hit.passage", "hit.licence", (-F.col("hit.distance")).alias("similarity")
    ).dropDuplicates(["doc_id", "passage"])


def scan_licences(
    docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """``doc_id, passage, licence, similarity``: the passages that read like a licence.

    Each distinct passage of a document is reported once, with its most
    similar licence (ties: the first by name). A notice inside longer text is
    reported unless a reported line or block with the same licence holds it.
    Null and empty texts have no passages.
    """
    known = templates_by_size(docs, templates, similarity)
    # As many rows as there are templates.
    summary = known.groupBy("template_pairs").agg(F.max("n_pairs").alias("largest")).collect()
    largest = max((row["largest"] for row in summary), default=0)
    words = telling_words([row["template_pairs"] for row in summary], similarity)
    text = F.regexp_replace("text", "\r", "")
    candidates = identified(docs, "text").where(holds_any(F.col("text"), words))
    blocks = candidates.select("doc_id", F.explode(blocks_of(text)).alias("block")).where(holds_any(F.col("block"), words))
    # The first passage of a block is the block itself.
    passages = F.array_distinct(F.concat(F.array("block"), F.split("block", "\n")))
    split = blocks.select("doc_id", F.posexplode(passages).alias("at", "passage")).where(holds_any(F.col("passage"), words))
    compared = cut_lineage(split.select("doc_id", "passage", (F.col("at") == 0).alias("is_block")))
    # Every distinct word but the last starts a pair, so more words than that can't fit any template.
    fitting = compared.withColumn("words", words_of(F.col("passage"))).where(F.size(F.array_distinct("words")) - 1 <= largest)
    pairs = fitting.withColumn("pairs", word_pairs(F.col("words"))).withColumn("n_pairs", F.size("pairs")).drop("words")
    shared = F.size(F.array_intersect("pairs", "template_pairs"))
    dice = 2 * shared / (F.col("n_pairs") + F.size("template_pairs"))
    found = pairs.join(F.broadcast(known), "n_pairs").withColumn("similarity", dice).where(F.col("similarity") >= similarity)
    ranking = F.struct(-F.col("similarity"), F.col("licence"))
    best = found.groupBy("doc_id", "passage").agg(
        F.min_by("licence", ranking).alias("licence"), F.max("similarity").alias("similarity")
    )
    best = cut_lineage(best)
    within = notices_within(compared.where("is_block").select("doc_id", "passage"), templates, similarity)
    held = (F.col("w.doc_id") == F.col("b.doc_id")) & (F.col("w.licence") == F.col("b.licence")) & F.contains("b.passage", "w.passage")
    more = within.alias("w").join(best.alias("b"), held, "left_anti")
    return best.unionByName(more)
