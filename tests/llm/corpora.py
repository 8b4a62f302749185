"""Small test corpora and related helpers. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import make_df

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  two\twords \n",
    "no\u00a0break\u2003and\x1cother\x85spaces\u00a0 \u3000 stay",
    "Ünïcödé 漢字 😀 e\u0301 İ ß",
    "nul\x00byte <|endoftext|> it's they'll 12345",
    "ha " * 300,
)

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    "row",
    "size",
    "block",
    "variant",
    "digest",
    "statistics",
    "kept",
    "score",
    "host",
    "ids_",
    "a.b",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def mutate_text(text: str, seed: int, n_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = [f"x{rng.randrange(4)}"] * rng.randrange(
            2
        )
    return " ".join(words)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CLASHING_NAMES})


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text`` and the ``extra_schema`` columns in up to three partitions.

    The ``CLASHING_NAMES`` columns are added to check that operators handle column name collisions.
    """
    return with_clashing_columns(
        make_df(spark, f"doc_id long, text string{extra_schema}", rows).coalesce(3)
    )


def to_sorted_tuples(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
