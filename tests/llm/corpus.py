"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riglake.operators.rows import create_local_df

# Column names the operators use internally, plus a dotted name that could be parsed as a nested field.
CLASHING_COLUMNS = (
    "row",
    "doc",
    "id",
    "key",
    "size",
    "rank",
    "runs",
    "lines",
    "number",
    "first",
    "words",
    "a.b",
)


def random_text(seed: object, num_words: int, alphabet: str = "abcdefghij") -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(num_words)
    )


def apply_random_edits(text: str, num_edits: int, seed: object) -> str:
    """Insert, delete or replace a word at each of ``num_edits`` random positions."""
    rng = random.Random(str(seed))
    words = text.split()
    for position in sorted(rng.sample(range(len(words)), num_edits), reverse=True):
        new_word = f"x{rng.randrange(10**9)}"
        words[position : position + 1] = rng.choice(
            [[], [new_word], [new_word, words[position]]]
        )
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a two-partition DataFrame of ``doc_id`` and ``text``, with extra columns to test name collisions."""
    docs = create_local_df(spark, rows, "doc_id bigint, text string").repartition(2)
    return docs.withColumns({name: lit(name) for name in CLASHING_COLUMNS})


def clashing_columns_preserved(rows: list[dict]) -> bool:
    return all(row[name] == name for row in rows for name in CLASHING_COLUMNS)
