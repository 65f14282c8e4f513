"""Small invented texts, odd ones included, for the corpus operators."""

from __future__ import annotations

import os
import random

import pytest

# Spark's Python workers import the package from here.
os.environ["PYTHONPATH"] = os.pathsep.join([os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))), os.environ.get("PYTHONPATH", "")])

SCHEMA = "doc_id long, text string, source string, shard string, score string, row string"


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    long = words(1, 30_000)
    return [None, "", "   ", "one", "Two words.", long, long + " end", words(2, 300), words(2, 300), words(3, 900), "x" * 5000, "a  b\n c\t　d ",
            "<|endoftext|> in <|endoftext|>text", "日本語 のテキスト 🙂🙂", "don't we'll", "é é", *[words(k, 5 + k * 7) for k in range(10, 60)]]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with sources, null among them, columns named like results, and
    one row given twice."""
    rows = [(i, t, [None, "b", "a", "é"][i % 4], "s", "x", "r") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[7]], SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
