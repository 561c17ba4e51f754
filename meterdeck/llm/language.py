"""Language identification by multinomial logistic regression on hashed TF-IDF character n-grams.

The weights are trained with FTRL-Proximal (McMahan et al., 2013), whose elastic-net penalty keeps them sparse.
Each worker trains on one partition of the examples, and the optimiser states are averaged after every epoch.
The output probabilities are calibrated by temperature scaling on a holdout set.
"""

import json
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from meterdeck.llm import arrays, tasks
from meterdeck.sources import files
from meterdeck.sources.scratch import create_local_df

UNDETERMINED = "und"
MAX_WEIGHTS = 1 << 25
_BATCH_BYTES = 1 << 16
_CALIBRATION_INTERVAL = 5
_EXCERPT_WORDS = (2, 8)
_TEMPERATURES = np.geomspace(0.05, 20, 61)


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. `sample_per_language` caps the training sample, but the IDF uses all documents."""

    longest_ngram: int = 3
    feature_bits: int = 18
    sample_per_language: int = 2000
    epochs: int = 3
    workers: int = 6
    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    settings: TrainingSettings
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vectors(
        self, texts: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return L2-normalised TF-IDF vectors in CSR form: feature indices, values and row offsets.

        Term frequencies are scaled by their square root, which, unlike log scaling, is invariant to text length.
        """
        features, counts, offsets = _ngram_counts(texts, self.settings)
        values = np.sqrt(counts, dtype=np.float32) * self.idf[features]
        norms = np.sqrt(np.add.reduceat(values * values, offsets[:-1]))
        return features, values / np.repeat(norms, np.diff(offsets)), offsets

    def logits(self, texts: Sequence[str]) -> np.ndarray:
        features, values, offsets = self.vectors(texts)
        spans = map(slice, offsets[:-1], offsets[1:])
        return np.array(
            [
                values[span] @ self.weights.take(features[span], axis=0)
                for span in spans
            ],
            np.float64,
        )


def fit_language_model(
    labelled_docs: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> LanguageModel:
    """Train a model on `text` and `lang`, ignoring rows with a null language or no letters.

    Sampling is based on a hash of the text, so it is deterministic. If there are no valid rows, the model has no
    languages. The model is limited to `MAX_WEIGHTS` weights to bound its broadcast size.
    """
    rows = labelled_docs.where(F.col("lang").isNotNull() & _has_letter())
    rows = rows.select(
        F.col("text").cast("binary").alias("text"),
        F.col("lang").cast("string").alias("lang"),
    )
    n_features = 1 << settings.feature_bits
    lang_stats = rows.groupBy("lang").agg(
        F.count("*").alias("n_rows"), F.approx_count_distinct("text").alias("n_texts")
    )
    lang_stats = sorted(lang_stats.limit(MAX_WEIGHTS // n_features + 1).collect())
    if len(lang_stats) * n_features > MAX_WEIGHTS:
        raise ValueError(
            f"More than {MAX_WEIGHTS // n_features} languages need fewer feature_bits"
        )
    weights = np.zeros((n_features, len(lang_stats)), np.float32)
    idf = _compute_idf(rows, sum(stats.n_rows for stats in lang_stats), settings)
    model = LanguageModel(
        tuple(stats.lang for stats in lang_stats), settings, idf, weights
    )
    if not lang_stats:
        return model

    sample = _sample_per_language(rows, lang_stats, settings)
    is_holdout = F.col("place") % _CALIBRATION_INTERVAL == 0
    model = replace(model, weights=_train_weights(sample.where(~is_holdout), model))
    return replace(
        model, temperature=_calibrate_temperature(sample.where(is_holdout), model)
    )


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Save a model to the new directory `path`: first the features as Parquet, then the metadata as `model.json`."""
    weights = arrays.lists(
        model.weights.ravel(), np.arange(len(model.idf) + 1) * len(model.languages)
    )
    features = pa.table(
        {"feature": np.arange(len(model.idf)), "idf": model.idf, "weights": weights}
    )
    spark.createDataFrame(features).write.parquet(files.join(path, "features"))
    metadata = {
        "languages": model.languages,
        "settings": asdict(model.settings),
        "temperature": model.temperature,
    }
    files.create_text_file(spark, files.join(path, "model.json"), json.dumps(metadata))


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model written by `save_language_model`, for use on unlabelled corpora."""
    metadata = json.loads(files.read_text(spark, files.join(path, "model.json")))
    features = (
        spark.read.parquet(files.join(path, "features")).toArrow().sort_by("feature")
    )
    languages = tuple(metadata["languages"])
    settings = TrainingSettings(**metadata["settings"])
    weights = arrays.flatten_list_column(features["weights"])[0].reshape(
        len(features), len(languages)
    )
    return LanguageModel(
        languages,
        settings,
        features["idf"].to_numpy(),
        weights,
        metadata["temperature"],
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` (the most likely language of the full `text`) and `score` (its probability).

    Texts that are null or have no letters get `und` with a score of 0, as do all texts if the model has no
    languages. Ties are broken alphabetically. Each row is scored independently, including duplicates. Existing
    `lang_pred` and `score` columns are overwritten, and all other columns pass through.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    tasks.ship_library(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return _predict_batch(texts, broadcast_model.value)

    undetermined = F.struct(
        F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")
    )
    prediction = F.when(_has_letter(), predict(F.col("text").cast("binary"))).otherwise(
        undetermined
    )
    output_columns = {
        "lang_pred": F.col("lang_pred.lang"),
        "score": F.col("lang_pred.score"),
    }
    return docs.withColumn("lang_pred", prediction).withColumns(output_columns)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose predicted language has a probability of at least `min_score`. Columns are unchanged.

    Texts that are null or have no letters are always dropped. If the model has no languages, all others are kept.
    """
    scored = identify_language(
        docs.where(_has_letter()).select("text", F.struct("*").alias("row")), model
    )
    return scored.where(F.col("score") >= (min_score if model.languages else 0)).select(
        "row.*"
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _decode_texts(texts: pa.ChunkedArray) -> list[str]:
    return [(text or b"").decode(errors="replace") for text in texts.to_pylist()]


def _ngram_counts(
    texts: Sequence[str], settings: TrainingSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed n-gram feature indices, counts and row offsets. Runs of ASCII non-letters count as one space."""
    padded = [f" {text.lower()} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    key_type = np.promote_types(
        np.uint32, np.min_scalar_type(len(texts) << settings.feature_bits)
    )
    base_keys = np.arange(len(texts) + 1, dtype=key_type) << settings.feature_bits
    doc_keys = np.repeat(base_keys[:-1], [len(text) for text in padded])
    is_letter = (code_points > 127) | (
        (code_points >= ord("a")) & (code_points <= ord("z"))
    )
    keep_indices = np.flatnonzero(
        np.append(
            True, is_letter[1:] | is_letter[:-1] | (doc_keys[1:] != doc_keys[:-1])
        )
    )
    code_points = (code_points * is_letter)[keep_indices]
    doc_keys = doc_keys[keep_indices]

    hashes = np.ones(len(code_points) + 1, np.uint32)
    keys = []
    for end_offset in range(settings.longest_ngram):
        hashes = (hashes[:-1] + code_points[end_offset:]) * np.uint32(0x9E3779B1)
        hashes ^= hashes >> 15
        start_doc_keys = doc_keys[: len(hashes)]
        keys.append(
            (start_doc_keys | hashes >> (32 - settings.feature_bits))[
                start_doc_keys == doc_keys[end_offset:]
            ]
        )
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return (
        (keys & ((1 << settings.feature_bits) - 1)).astype(np.intp),
        counts,
        np.searchsorted(keys, base_keys),
    )


def _compute_idf(
    rows: DataFrame, n_rows: int, settings: TrainingSettings
) -> np.ndarray:
    def count_doc_freqs(batches):
        totals = np.zeros(1 << settings.feature_bits, np.int64)
        for docs in tasks.rebatch_by_text_size(batches, _BATCH_BYTES):
            np.add.at(
                totals, _ngram_counts(_decode_texts(docs["text"]), settings)[0], 1
            )
        yield {"feature": np.flatnonzero(totals), "n_docs": totals[totals > 0]}

    partial_counts = tasks.map_batches(
        rows.select("text"), count_doc_freqs, "feature long, n_docs long"
    )
    doc_freqs = (
        partial_counts.groupBy("feature").agg(F.sum("n_docs").alias("n_docs")).toArrow()
    )
    n_docs = np.zeros(1 << settings.feature_bits)
    n_docs[doc_freqs["feature"].to_numpy()] = doc_freqs["n_docs"].to_numpy()
    return (1 + np.log((1 + n_rows) / (1 + n_docs))).astype(np.float32)


def _sample_per_language(
    rows: DataFrame, lang_stats: list[Row], settings: TrainingSettings
) -> DataFrame:
    """Sample at most `sample_per_language` distinct texts per language, with their row number in `place`.

    The sampling fraction is based on the distinct text count, so heavy duplication does not shrink the sample.
    """
    max_samples = settings.sample_per_language
    fractions = [
        (stats.lang, label, 1.5 * max_samples / stats.n_texts)
        for label, stats in enumerate(lang_stats)
    ]
    languages = create_local_df(
        rows.sparkSession, fractions, "lang string, label long, share double"
    )
    sample_key = F.pmod(F.xxhash64("text"), F.lit(1 << 52)) / (1 << 52)
    sample = (
        rows.join(F.broadcast(languages), "lang")
        .where(sample_key < F.col("share"))
        .select("label", "text")
        .distinct()
    )
    row_number = F.row_number().over(Window.partitionBy("label").orderBy(sample_key))
    return tasks.checkpoint_and_clean_shuffle(
        sample.withColumn("place", row_number).where(F.col("place") <= max_samples)
    )


def _iter_examples(batches) -> Iterator[tuple[list[str], np.ndarray]]:
    """Yield batches of texts and labels, augmented with excerpts so that the model learns to classify short texts."""
    for docs in tasks.rebatch_by_text_size(batches, _BATCH_BYTES):
        texts = []
        for text in _decode_texts(docs["text"]):
            words, text_hash = text.split(), zlib.crc32(text.encode())
            starts = [
                text_hash % max(len(words) - size + 1, 1) for size in _EXCERPT_WORDS
            ]
            texts += [
                text,
                *(
                    " ".join(words[start : start + size])
                    for start, size in zip(starts, _EXCERPT_WORDS)
                ),
            ]
        yield texts, np.repeat(docs["label"].to_numpy(), 1 + len(_EXCERPT_WORDS))


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def _ftrl_weights(
    z: np.ndarray, n: np.ndarray, settings: TrainingSettings
) -> np.ndarray:
    """Return the weights that minimise the regularised cumulative loss.

    `z` accumulates the gradients and `n` the squared gradients.
    """
    soft_thresholded = z - z.clip(-settings.l1, settings.l1)
    return -soft_thresholded / (
        (settings.beta + np.sqrt(n)) / settings.alpha + settings.l2
    )


def _train_weights(sample: DataFrame, model: LanguageModel) -> np.ndarray:
    settings = model.settings
    sc = sample.sparkSession.sparkContext
    sharded = sample.withColumn("worker", F.col("place") % settings.workers)
    n_workers = sharded.select("worker").distinct().count()
    z = np.zeros_like(model.weights)
    n = np.zeros_like(model.weights)
    for _ in range(settings.epochs):
        state = sc.broadcast((model, z, n))
        deltas = tasks.map_groups(
            sharded,
            ["worker"],
            partial(_run_epoch, state=state),
            "cell long, z double, n double",
        )
        delta_sums = (
            deltas.groupBy("cell")
            .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
            .toArrow()
        )
        state.unpersist()
        for name, total in (("z", z), ("n", n)):
            total.ravel()[delta_sums["cell"].to_numpy()] += (
                delta_sums[name].to_numpy() / n_workers
            )
    return _ftrl_weights(z, n, settings)


def _run_epoch(share: pa.Table, state) -> dict:
    """Run one FTRL update per example in a worker's partition, interleaving languages, and return the state deltas."""
    model, z_before, n_before = state.value
    z, n = z_before.copy(), n_before.copy()
    for texts, labels in _iter_examples(
        share.sort_by([("place", "ascending"), ("label", "ascending")]).to_batches()
    ):
        features, values, offsets = model.vectors(texts)
        for span, label in zip(map(slice, offsets[:-1], offsets[1:]), labels):
            active = features[span]
            z_active = z.take(active, axis=0)
            n_active = n.take(active, axis=0)
            weights = _ftrl_weights(z_active, n_active, model.settings)
            errors = np.exp(_log_softmax(values[span] @ weights))
            errors[label] -= 1
            gradient = np.outer(values[span], errors)
            n[active] = n_updated = n_active + gradient * gradient
            z[active] = (
                z_active
                + gradient
                - (np.sqrt(n_updated) - np.sqrt(n_active))
                / model.settings.alpha
                * weights
            )
    changed_indices = np.flatnonzero((z != z_before) | (n != n_before))
    return {
        "cell": changed_indices,
        "z": (z - z_before).ravel()[changed_indices],
        "n": (n - n_before).ravel()[changed_indices],
    }


def _calibrate_temperature(holdout: DataFrame, model: LanguageModel) -> float:
    """Return the temperature that minimises log loss on the holdout set.

    Label smoothing with the weight of one example keeps the optimum finite when nothing is misclassified.
    """
    broadcast_model = holdout.sparkSession.sparkContext.broadcast(model)

    def compute_losses(batches):
        for texts, labels in _iter_examples(batches):
            neg_log_probs = -_log_softmax(
                broadcast_model.value.logits(texts) / _TEMPERATURES[:, None, None]
            )
            yield {
                "temperature": _TEMPERATURES,
                "own": neg_log_probs[:, np.arange(len(labels)), labels].sum(axis=1),
                "any": neg_log_probs.mean(axis=2).sum(axis=1),
                "size": np.full(len(_TEMPERATURES), len(labels)),
            }

    batch_losses = tasks.map_batches(
        holdout, compute_losses, "temperature double, own double, any double, size long"
    )
    loss = F.sum("own") + F.sum("any") / F.sum("size")
    ranked = (
        batch_losses.groupBy("temperature")
        .agg(loss.alias("loss"))
        .orderBy("loss", F.abs(F.log("temperature")))
    )
    best = ranked.first()
    return best["temperature"] if best else 1.0


def _predict_batch(texts: pa.Array, model: LanguageModel) -> pa.Array:
    batches = tasks.rebatch_by_text_size(
        [pa.record_batch({"text": texts})], _BATCH_BYTES
    )
    logits = np.concatenate(
        [model.logits(_decode_texts(docs["text"])) for docs in batches]
    )
    scores = np.exp(_log_softmax(logits / model.temperature).max(axis=1))
    languages = pa.array(model.languages).take(logits.argmax(axis=1))
    return pa.StructArray.from_arrays([languages, scores], ["lang", "score"])
