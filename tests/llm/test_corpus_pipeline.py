"""The stages in order over made-up documents."""

from __future__ import annotations

import uuid

import corpus_pipeline
from phreatic.session import shared_path
from tests.llm.rows import documents, odd_texts, random_text


def test_each_decision_takes_effect(spark):
    clean = [random_text(i, 120) for i in range(30)]
    item = random_text(900, 40)
    # The token is made up for the test.
    texts = [*clean, clean[3], clean[4] + " end", random_text(50, 100) + item + random_text(51, 50)]
    texts += [random_text(60, 100) + " token = abcdef123456 ", "short", *odd_texts()[:4], None]
    folder = shared_path(spark, "input", uuid.uuid4().hex)
    table = documents(spark, [*texts])
    table.union(table.where("doc_id = 7")).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == table.columns
    rows = {r.doc_id: r.text for r in docs.collect()}
    assert set(rows) == {*range(30), 33} and docs.count() == 31
    assert all(rows[i] == clean[i] for i in range(30)) and "token = abc" not in rows[33]
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(rows)
    docs.limit(0).write.mode("overwrite").parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
