"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory containing `documents.parquet` and
`benchmark.parquet`. Every stage except the last returns the retained documents and preserves all input columns,
regardless of their names. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterdeck.llm.decontamination import flag_contaminated
from meterdeck.llm.jaccard import keep_one_per_component
from meterdeck.llm.language import fit_language_model, filter_by_language_score
from meterdeck.llm.packing import tokenize_and_split, pack_pieces
from meterdeck.llm.queries import SEQUENCE_TOKENS, packing_vocabulary, table
from meterdeck.llm.repeated_words import remove_repeated_words
from meterdeck.session import start_session
from meterdeck.sources import files
from meterdeck.sources.scratch import scratch_folder, temporary_folder

MIN_LANGUAGE_SCORE = 0.5


def _nest_extra_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, nesting the other columns in a struct to avoid name collisions in operators."""
    return docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("others")
    )


def _unnest_extra_columns(nested_df: DataFrame, docs: DataFrame) -> DataFrame:
    extras = F.col("others")
    return nested_df.select(
        *[
            "text" if name.lower() == "text" else extras[name].alias(name)
            for name in docs.columns
        ]
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop documents that score low for every language.

    Documents whose text is null or has no letters are always dropped; if there are no labels, nothing else is.
    A null `lang` does not cause a document to be dropped and is left unchanged.
    """
    return filter_by_language_score(docs, fit_language_model(docs), MIN_LANGUAGE_SCORE)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at a Jaccard threshold of 0.8 on 5-word shingles, keeping the smallest id per connected component.

    Duplicate rows are reduced to one. Documents with no words or a null id belong to no component and are kept.
    """
    return keep_one_per_component(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all 35-word passages that occur more than once, and update `n_chars` for modified texts.

    Documents with every word removed are dropped. Those with a null text or no words to begin with are unchanged.
    """
    deduped_df = remove_repeated_words(_nest_extra_columns(docs), window=35)
    is_unchanged = F.col("n_removed") == 0
    if "n_chars" in docs.columns:
        n_chars = F.when(is_unchanged, F.col("others.n_chars")).otherwise(
            F.length("text")
        )
        deduped_df = deduped_df.withColumn(
            "others", F.col("others").withField("n_chars", n_chars)
        )
    return _unnest_extra_columns(
        deduped_df.where(is_unchanged | (F.col("n_removed") < F.col("n_words"))), docs
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with null or empty text are kept."""
    flagged_df = flag_contaminated(
        _nest_extra_columns(docs), table(spark, sf_dir, "benchmark")
    )
    return _unnest_extra_columns(flagged_df.where(~F.col("contaminated")), docs)


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's pieces with their token ids and packed sequence positions. Null text counts as empty."""
    return pack_pieces(
        tokenize_and_split(docs, packing_vocabulary(), SEQUENCE_TOKENS), SEQUENCE_TOKENS
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, with each stage reading the previous one's Parquet output.

    The result is written to the new directory `output`, which defaults to one under `spark.checkpoint.dir`.
    Intermediate files are deleted.
    """
    docs = table(spark, sf_dir, "documents")
    with temporary_folder(spark, "stages") as tmp_dir:
        paths = [files.join(tmp_dir, name) for name, _ in STAGES[:-1]] + [
            output or scratch_folder(spark, "sequences")
        ]
        for (_, stage), path in zip(STAGES, paths):
            stage(spark, docs, sf_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    arguments = parser.parse_args()
    run(start_session("corpus pipeline"), arguments.data_dir, arguments.output)
