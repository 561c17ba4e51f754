"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

The directory contains `documents`, `benchmark`, `embeddings`, `pages` and `conversations`, each as `<name>.parquet`.
Where the operators return text or token ids, these queries reduce them to digests for easy comparison.
"""

from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterdeck.llm import neighbours, url_rules
from meterdeck.llm.chat import format_chats
from meterdeck.llm.decontamination import flag_contaminated
from meterdeck.llm.jaccard import jaccard_components
from meterdeck.llm.language import fit_language_model, identify_language
from meterdeck.llm.packing import tokenize_and_split, pack_pieces
from meterdeck.llm.repeated_bytes import remove_repeated_bytes
from meterdeck.llm.repeated_words import remove_repeated_words
from meterdeck.llm.token_files import read_token_files, write_token_files
from meterdeck.llm.tokens import Vocabulary
from meterdeck.sources import files
from meterdeck.sources.scratch import scratch_folder

SEQUENCE_TOKENS = 4096
URL_RULES = (
    (url_rules.ALLOW, "org/"),
    (url_rules.BLOCK, "example.org/es/"),
    (url_rules.BLOCK, "example.org/en/1"),
    (url_rules.ALLOW, "com/fr/"),
    (url_rules.BLOCK, "com/de/"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def packing_vocabulary() -> Vocabulary:
    return Vocabulary.load("word_bpe_49k.json", end_id=1)


def duckdb_sql(query: Callable) -> str | None:
    """Return the query's equivalent DuckDB SQL, or None if it has none. The SQL reads views named after the datasets."""
    sql_file = resources.files(__package__) / f"{query.__name__}.sql"
    return sql_file.read_text() if sql_file.is_file() else None


def repaired_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, applying the minimum-cost repair that makes its roles valid."""
    return format_chats(table(spark, data_dir, "conversations"))


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and return per-document removal statistics."""
    return remove_repeated_bytes(
        table(spark, data_dir, "documents").select("doc_id", "text"), window=200
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2(F.coalesce("text", F.lit(b"")), 256).alias("kept_sha256"),
    )


def repeated_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 35-word passages and return per-document removal statistics."""
    deduplicated_df = remove_repeated_words(
        table(spark, data_dir, "documents").select("doc_id", "text"), window=35
    )
    normalised_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% of documents marked `held_out` are excluded from training."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    model = fit_language_model(docs.where(~F.col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report each document's closest match."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contaminated(docs, table(spark, data_dir, "benchmark")).drop("text")


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents as compressed token files to a new scratch directory, then read them back and summarise them."""
    output_dir = scratch_folder(spark, "tokens")
    write_token_files(
        table(spark, data_dir, "documents"),
        output_dir,
        Vocabulary.load("byte_bpe_50k.json", end_id=2),
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = table(spark, data_dir, "embeddings")
    index = neighbours.build_index(vectors)
    query_vectors = vectors.where(F.col("vec_id") % 20 == 0)
    return neighbours.search(
        index,
        query_vectors,
        k=20,
        depth=neighbours.depth_for_recall(index, query_vectors, k=20),
    ).drop("cell")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token training sequences and return the placement of each piece."""
    pieces = tokenize_and_split(
        table(spark, data_dir, "documents"), packing_vocabulary(), SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree, using a 0.9 Jaccard threshold on 3-word shingles."""
    return jaccard_components(
        table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate `URL_RULES` for each page. Pages that match no rule are allowed."""
    return url_rules.apply_url_rules(
        table(spark, data_dir, "pages"), url_rules.build_rule_table(spark, URL_RULES)
    )


ALL = (
    repaired_chats,
    repeated_byte_removal,
    repeated_word_removal,
    predicted_languages,
    benchmark_contamination,
    token_file_round_trip,
    nearest_embeddings,
    packed_sequences,
    near_duplicate_components,
    url_verdicts,
)
