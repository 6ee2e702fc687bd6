"""Small corpora, made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

WORDS = "the ocean holds many bright fish while old ships cross its deep water under a quiet sky and small birds".split()


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Null, empty, blank, very long, repeated and multilingual texts."""
    rng = random.Random(3)
    prose = [" ".join(rng.choices(WORDS, k=rng.randint(1, 300))) for _ in range(60)]
    signs = list("ab ßÉé.,!?'’\n\t<|>▁1²Σς日本🙂") + ["<|endoftext|>", "'s ", "  ", "Don't "]
    noise = ["".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(150)]
    return [None, "", " ", "\n", None, "", *prose, *prose[:5], *noise, " ".join(rng.choices(WORDS, k=30_000)), "x" * 20_000]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts):
    """doc_id, text and columns whose names clash with what operators add."""
    rows = [(k * 7 % 1009, text, "a", 1, 0.5, 3) for k, text in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, label string, start int, score double, shard int").repartition(5)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
