"""Test the corpus pipeline end to end on synthetic documents, with a case targeting each stage."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import make_df, random_text

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN_DOC_IDS = set(range(40))
(
    NO_TEXT,
    NO_LETTER,
    UNLABELLED,
    COPY,
    NEAR_COPY,
    QUOTING,
    ALSO_QUOTING,
    ONLY_QUOTE,
    LEAKING,
) = range(40, 49)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    rng = random.Random(0)
    data_dir = tmp_path_factory.mktemp("corpus")
    alphabets = {"aa": "abcdefgh", "zz": "stuvwxyz"}
    docs = [
        (random_text(rng, 150, alphabet), lang)
        for _ in range(20)
        for lang, alphabet in alphabets.items()
    ]
    passage, item, *unique_texts = (
        random_text(rng, size, alphabets["aa"]) for size in (60, 25, 9000, 80, 80, 80)
    )
    docs += [
        (None, "aa"),
        ("12 34", None),
        (unique_texts[0], None),
        docs[0],
        (docs[2][0] + " abc", "aa"),
    ]
    overlapping_texts = (
        f"{unique_texts[1]}\n{passage}",
        f"{passage} {unique_texts[2]}",
        passage,
        f"{item} {unique_texts[3]}",
    )
    docs += [(text, "aa") for text in overlapping_texts]
    rows = [
        (index, text, lang, None, text and len(text))
        for index, (text, lang) in enumerate(docs)
    ]
    colliding_cols = {
        name: F.lit(name)
        for name in ("score", "n_removed", "contaminated", "others", "row", "length")
    }
    make_df(spark, [*rows, rows[5]], DOCUMENT_SCHEMA).withColumns(
        colliding_cols
    ).write.parquet(str(data_dir / "documents.parquet"))
    make_df(spark, [(1, item)], "item_id long, text string").write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, corpus_dir, monkeypatch):
    stage_inputs = []

    def spy_on(stage):
        return lambda spark, df, data_dir: stage_inputs.append(
            (df.dtypes, df.collect())
        ) or stage(spark, df, data_dir)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    pieces = corpus_pipeline.run(spark, corpus_dir).collect()

    assert all(dtypes == stage_inputs[0][0] for dtypes, _ in stage_inputs)
    ids_by_stage = [{row.doc_id for row in rows} for _, rows in stage_inputs]
    removed_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert removed_ids == [
        {NO_TEXT, NO_LETTER},
        {COPY, NEAR_COPY},
        {ONLY_QUOTE},
        {LEAKING},
    ]
    initial_docs, final_docs = (
        {row.doc_id: row for row in stage_inputs[index][1]} for index in (0, -1)
    )
    assert all(
        final_docs[doc_id] == initial_docs[doc_id]
        for doc_id in [*CLEAN_DOC_IDS, UNLABELLED]
    )
    for doc_id in (QUOTING, ALSO_QUOTING):
        assert (len(final_docs[doc_id].text.split()), final_docs[doc_id].n_chars) == (
            80,
            len(final_docs[doc_id].text),
        )
    assert sorted(piece.doc_id for piece in pieces if piece.piece == 0) == sorted(
        ids_by_stage[-1]
    )


def test_handles_empty_input(spark, tmp_path):
    make_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    make_df(spark, [], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
