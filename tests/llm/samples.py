"""Synthetic texts and vectors, and reference implementations of several operators."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.operators.frames import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "a",
    "Two words",
    "  Padded   and\tSPACED out\n",
    "no\N{NO-BREAK SPACE}break \x1c \x00 \x85",
    "ÄÖÜ İ ΟΔΟΣ straße e\u0301 \u0301",
    "日本語のテキスト 😀🦜",
    "▁ marks ▁▁ <s> <0x41> <|endoftext|> don't 1234",
    "same same same same same",
    "same same same same same",
]

# Intermediate and output column names used by the operators.
_CLASHING_NAMES = (
    """id key row held_out word score sample ids fingerprint component_id node root
    host path rule verdict prefix digest salt label rate count length start shard block vector
    floor rank offset sequence_id repeat record_id problem kept n_links""".split()
)


def random_text(
    seed: int, num_words: int, syllables: str = "th er on an in ed st ou"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return (
        " ".join(word + rng.choice(["", "", "", "", ",", ".\n"]) for word in words)
        + "."
    )


LONG_TEXT = random_text(0, 120_000) + " " + "ab" * 4000


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in _CLASHING_NAMES if name not in df.columns}
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition (doc_id, text) DataFrame with extra columns to test name collisions."""
    df = create_small_dataframe(spark, rows, "doc_id long, text string")
    return with_clashing_columns(df.repartition(3))


def make_embeddings_df(
    spark: SparkSession, rows: Iterable[tuple], element_type: str = "double"
) -> DataFrame:
    df = create_small_dataframe(
        spark, rows, f"vec_id long, embedding array<{element_type}>"
    )
    return with_clashing_columns(df.repartition(3))


def edge_case_rows() -> list[tuple]:
    """Return the edge-case texts plus a very long text, a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, LONG_TEXT]))
    return [
        *rows,
        rows[4],
        (5, "another text under a used id"),
        (None, "a text without an id"),
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
