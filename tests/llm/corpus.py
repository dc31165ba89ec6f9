"""Synthetic text generators and pure-Python reference implementations shared by the corpus tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ka lo mi ne su ta ri po ve da xu bé ño sch ing tion".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "One two three four \x1c five \x00 six 😀 É é\n\n\nend\r\n",
    "x" * 70_000,
    "la " * 30_000,
]
# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = "id row size key draw rank kept score tokens line spans dropped rest copies target place".split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    return words_of((text or "").encode().lower().decode())


def generate_text(seed: int, num_words: int, per_line: int = 10**9) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + per_line])
        for start in range(0, num_words, per_line)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(
        [i for i, word in enumerate(words) if "\n" not in word], num_edits
    ):
        words[index] = "".join(rng.choices("qwzj", k=8))
    return " ".join(words)


def documents(
    spark: SparkSession, texts: Iterable, ids: Iterable | None = None, **columns: list
) -> DataFrame:
    """Build a multi-partition DataFrame of texts, with extra columns that test for name collisions.

    IDs default to a sequence starting at 0.
    """
    texts = list(texts)
    arrays = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        **{
            name: pa.array(values, pa.string())
            for name, values in {"text": texts, **columns}.items()
        },
    }
    return (
        spark.createDataFrame(pa.table(arrays))
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("x")))
    )


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    rows = df.collect()
    rows_by_id = {row[id_col]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def compute_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
