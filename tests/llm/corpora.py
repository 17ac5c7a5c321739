"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "north": ("kra", "sten", "borg", "isk", "hal", "vik", "und", "gry"),
    "south": ("la", "mio", "ción", "pa", "ero", "ña", "do", "bel"),
    "east": ("щи", "ров", "ка", "ный", "то", "ме", "зна", "ль"),
}

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "\n\nÉcole ÉCOLE\xa0no\u2003break\x1c\x00 😀 日本語\r\n",
    "x" * 300 + " " + "x" * 299 + "y",
)


def generate_words(
    rng: random.Random, count: int, language: str = "north"
) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def text_of(rng: random.Random, count: int, language: str = "north") -> str:
    return " ".join(generate_words(rng, count, language))


def substitute_words(rng: random.Random, words: Sequence[str], count: int) -> list[str]:
    positions = set(rng.sample(range(len(words)), count))
    return [
        f"other{rng.randrange(50)}" if pos in positions else word
        for pos, word in enumerate(words)
    ]


def create_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def create_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    return create_df(spark, texts.items(), "doc_id long, text string")


def build_corpus(
    rng: random.Random, texts: Iterable[str | None]
) -> dict[int, str | None]:
    """Return the given texts plus the edge cases, keyed by random, unordered ids that may be negative."""
    texts = [*texts, *EDGE_CASE_TEXTS]
    return dict(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))


def collect_by_id(df: DataFrame) -> dict[int, Row]:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}
