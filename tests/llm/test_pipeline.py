"""The corpus pipeline from end to end, on odd and on empty documents."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.texts import SCHEMA, documents, with_clashing_columns
from tillroll.llm.sentencepiece_fst import decode, default_model_path, load_model


def test_all_stages(spark, tmp_path):
    """Every stage takes further columns whatever their names, and hands them on as they were."""
    rows = documents(31, 120)
    docs = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    docs.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = str(tmp_path / name.replace(" ", "-"))
        stage(spark, docs, str(tmp_path)).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == columns, name
        assert docs.filter("kept = 'other' AND copies = 'other' AND n_words = 'other'").count() == docs.count() > 10, name
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded.columns == ["doc_id", "lang", "source", "piece_ids"]
    texts = {r.doc_id: r.text for r in docs.collect()}
    found = {r.doc_id: r.decoded for r in decode(encoded, load_model(default_model_path())).collect()}
    assert found.keys() == texts.keys() <= {r[0] for r in rows}


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_lines_that_are_similar_to_a_later_line_of_a_key(spark, tmp_path):
    """The first line of a key is like none of the others here, which come in similar pairs (made-up words)."""
    rnd = random.Random(18)
    lines = []
    for _ in range(30):
        words = ["a" + "".join(rnd.choice("bcdefghijklm") for _ in range(9)) + "z" for _ in range(8)]
        lines += [" ".join(words), " ".join(w[:5] + "q" + w[6:] for w in words)]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in enumerate(lines)], SCHEMA)
    kept = {r.doc_id for r in corpus_pipeline.lines(spark, docs, str(tmp_path)).filter("text <> ''").collect()}
    assert kept == set(range(0, 60, 2))
