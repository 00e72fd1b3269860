from __future__ import annotations

import os
import random

import pytest

from trifold.llm.tables import read_table

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Extra columns whose names the operations use themselves.
CLASHING = ", component_id string, terms string, features int, part string, `count` int"


def made_up_texts(seed: int = 5, n: int = 120) -> list[str | None]:
    """Invented texts: copies, near copies, shared passages, repeated lines and odd ones."""
    rng = random.Random(seed)
    words = ["the", "of", "Über", "naïve", "data,", "x1", "don't", "a", "stream.", "日本語", "END"] + [
        "".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(300)
    ]

    def prose(k: int) -> str:
        return "".join(w + rng.choice([" ", " ", " ", "\n", "  ", " \n ", "\t"]) for w in rng.choices(words, k=k))

    shared = prose(60)
    texts: list[str | None] = [None, "", " ", "\n\n \t", "one", "two words", "   ", "a  b   c \n d\n\n\ne ", "x  y  z \x1c w"]
    texts += [prose(rng.randint(1, 400)) for _ in range(n)]
    texts += [shared + prose(30), prose(5) + shared, prose(40) + shared + shared, shared]
    long = prose(9000)
    texts += [long, long.replace(" ", "\n"), long[:-3], prose(250) * 3]
    for text in texts[9:40]:
        texts.append(text)
        changed = text.split(" ")
        changed[rng.randrange(len(changed))] = "changed"
        texts.append(" ".join(changed))
    return texts


@pytest.fixture(scope="session")
def odd_documents(spark):
    """A documents table of invented texts in several partitions, with clashing extra columns."""
    texts = made_up_texts()
    random.Random(1).shuffle(texts)
    rows = [(i * 3, t, "en", f"site{i % 14}", 0, "x", "y", 1, "z", 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS + CLASHING).repartition(5).cache()


@pytest.fixture(scope="session")
def documents(spark):
    return read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents")


@pytest.fixture(params=["documents", "odd_documents"])
def any_documents(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)


def texts_of(df) -> dict[int, str | None]:
    return {r.doc_id: r.text for r in df.select("doc_id", "text").collect()}


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
