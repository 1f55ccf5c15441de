"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyframe.runtime import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row size count offset draw stretch shard slot kept score words spans document identity first root tile probe "
    "component turn copies rows grade tokens host path rule verdict window in_target index _salt _hot _right_0"
).split()


def generate_text(
    seed: int,
    n_words: int,
    syllables: Sequence[str] = ("ka", "lo", "mi", "ren", "tu", "sa", "vo", "ni"),
) -> str:
    """Generate random text with few repeated words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_rows(first_id: int) -> list[tuple]:
    """Return rows with null, empty, blank, special-character and very long texts, null IDs, and a duplicate row."""
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "One",
        "É é \x00 \x1c 😀 x",
        "y" * 70_001,
        generate_text(first_id, 30_000),
    ]
    duplicate = (first_id + len(texts), generate_text(first_id + 1, 40))
    return [
        *enumerate(texts, first_id),
        duplicate,
        duplicate,
        (None, generate_text(first_id + 2, 30)),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang, source), adding conflicting columns. lang and source are optional."""
    df = create_local_df(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
    )
    return with_conflicting_columns(df.repartition(num_partitions))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def ascii_lower(text: str | None) -> bytes:
    """Lowercase ASCII letters only. Returns bytes, so ``split()`` splits only on ASCII whitespace."""
    return (text or "").encode().lower()


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
