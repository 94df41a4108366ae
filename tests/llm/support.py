"""Test data helpers for the corpus tests. All text is synthetic."""

from __future__ import annotations

import os
from collections.abc import Iterable
from pathlib import Path
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "hash key size rank score kept version start target count taken piece ids".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "a",
    "1 2 3 !?",
    "😀 naïve 中文 Straße\x00",
    "ab" * 20_000,
]


def get_test_data_path(name: str = "sf0.01") -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def generate_text(rng: Random, word_count: int, alphabet: str = "abcdefghij") -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(word_count)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def documents(
    spark: SparkSession, data: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a ``doc_id``/``text`` DataFrame with extra columns that must not affect results."""
    return with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", data)
    )
