"""Small odd documents, made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, Measures int"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Made-up texts: null, empty, blank, symbols, very long runs, repeats, ties and invented personal data."""
    rng = random.Random(3)
    shared, line = sentence(rng, 60), sentence(rng, 9)
    return [
        None, "", "   \n\t ", "!!! --- ???", "a", "é", "\U0001F600 café " * 3,
        "a" * 15_000, "7" * 15_000, "1 " * 8_000, "+1 (555) 010-99 99 +", "x@y", "a@b.c_d@e.f, g@h.i..j@k.lm",
        "card 4111 1111 1111 1111 or 4111-1111-1111-1112; ip 10.0.0.256 and 010.1.2.3.4.5.6.7",
        "IBAN GB82 WEST 1234 5698 7654 32 \U0001F600 tel +44 20 7946 0958 0 mail me@x.org",
        shared, shared, sentence(rng, 30) + " " + shared + " " + sentence(rng, 30), shared + "\n" + sentence(rng, 40),
        "\n".join([line] * 6), (line + " ") * 40, sentence(rng, 300), sentence(rng, 25), sentence(rng, 19), sentence(rng, 20),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts as documents with null keys and sources, a repeated row and columns whose names clash with results."""
    rows = [(i if i % 7 else None, t, "en" if i % 3 else None, ["s1", "S2", None][i % 3], 5, "mine", 1) for i, t in enumerate(odd_texts)]
    return spark.createDataFrame([*rows, rows[15]], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
