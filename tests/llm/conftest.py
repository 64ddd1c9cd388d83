"""Documents that the tests of the corpus operators share."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdefghinorst") for _ in range(rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Made-up texts: null, empty, odd spaces, copies, near copies and one very long text."""
    rng = random.Random(4)
    plain = [sentence(rng, rng.randint(5, 120)) for _ in range(30)]
    near = [plain[0] + " one more", plain[1].replace(" ", "  ", 1), "so " + plain[2]]
    odd = [None, None, "", "   ", "word", "a b c", "\n\n", "x\ty  z\x1c q\n", "日本語 テキスト é ß", "same " * 40]
    return [*plain, *plain[:6], *near, *odd, sentence(rng, 9000)]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as documents with nulls in every column, a hot source and an extra column with a clashing name."""
    rows = [(i, t, None if i % 9 == 0 else "en", None if i % 11 == 0 else ("big" if i % 3 else f"s{i % 5}"),
             None if i % 7 == 0 else len(t or ""), i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA + ", node BIGINT").repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
