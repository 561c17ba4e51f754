"""Helpers for building small synthetic test corpora."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "One",
    "two words",
    "\x00",
    "12 34 !!",
    "né\u00a0café 東京 😀",
    None,
    "",
]


def make_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct).coalesce(2)


def documents(spark: SparkSession, texts) -> DataFrame:
    return make_df(spark, enumerate(texts), "doc_id long, text string")


def words(rng: random.Random, count: int, alphabet: str = "abcdefghéß") -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(count)]


def random_text(rng: random.Random, n_words: int, alphabet: str = "abcdefghéß") -> str:
    return " ".join(words(rng, n_words, alphabet))


def generate_overlapping_texts(
    seed: int, count: int, passage_words: int
) -> list[str | None]:
    """Build texts from overlapping slices of seed passages and earlier texts, plus repetitive and edge-case texts."""
    rng = random.Random(seed)
    sources = [words(rng, 3 * passage_words) for _ in range(4)]
    texts = []
    for _ in range(count):
        spliced = []
        for _ in range(rng.randint(1, 4)):
            source = rng.choice(sources)
            start = rng.randrange(len(source))
            spliced += source[
                start : start + rng.randint(1, 2 * passage_words)
            ] + words(rng, rng.choice([0, 1, 9]))
        sources.append(spliced)
        texts.append(
            "".join(
                word + rng.choices([" ", "\n", " \t\x0b"], [60, 1, 1])[0]
                for word in spliced
            )
        )
    two_token_texts = [
        " ".join(rng.choices("xy", k=6 * passage_words)) for _ in range(5)
    ]
    return [
        *texts,
        *texts[:3],
        *two_token_texts,
        "ha " * 30 * passage_words,
        "z" * 900,
        *EDGE_CASE_TEXTS,
    ]
