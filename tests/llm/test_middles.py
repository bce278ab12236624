"""Fill-in-middle texts against plain slicing, and restored exactly."""

from __future__ import annotations

import hashlib
import uuid

from phreatic.llm import middles
from phreatic.session import shared_path
from tests.llm.rows import documents, odd_texts, random_text

# Texts made up for the test; some look almost like marks.
TEXTS = [*odd_texts(), "<", "a<P", "S><", "has <M> inside", *("<é" + random_text(i, i % 9) + "<S" for i in range(300))]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(doc_id, text):
    text = text or ""
    digits = sha256(f"1:{doc_id}")
    h = [int(digits[i : i + 8], 16) for i in (0, 8, 16, 24)]
    n = len(text)
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_texts_are_rearranged_and_restored(spark):
    table = documents(spark, TEXTS)
    turned = middles.fill_in_middle(table)
    rows = {r.doc_id: r for r in turned.collect()}
    forms = set()
    for i, text in enumerate(TEXTS):
        row = rows[i]
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.text) == expected(i, text)
        assert row.output_sha256 == sha256(row.text) and row.source == f"src{i % 3}"
        forms.add(row.form)
    assert forms == {"plain", "psm", "spm"}
    assert {r.doc_id: r.text for r in middles.restore_texts(turned).collect()} == {i: t or "" for i, t in enumerate(TEXTS)}


def test_odd_tables_and_columns(spark):
    rows = [(None, "no id", "x", 1), (7, "same id", "y", 2), (7, "same id", "z", 3)]
    table = spark.createDataFrame(rows, "doc_id long, text string, form string, row int")
    found = middles.fill_in_middle(table)
    assert sorted((r.form, r.row) for r in found.collect()) == [("x", 1), ("y", 2), ("z", 3)]
    assert {r.row: r.form_ for r in found.collect()}[1] == "plain"
    assert {r.text for r in middles.restore_texts(found, "form_").collect()} == {"no id", "same id"}
    assert middles.restore_texts(middles.fill_in_middle(table.limit(0)), "form_").count() == 0


def test_pieces_are_cut_anywhere():
    pieces = middles.cut([(0, 5, 9), (1, 0, 3)], 4)
    assert pieces == [(0, 5, 9), (0, 9, 9), (1, 0, 3)]
    assert middles.cut(pieces, 5) == [(0, 5, 9), (0, 9, 9), (1, 0, 1), (1, 1, 3)]
    order = (2, 0, 1)
    assert middles.disarrange(middles.arrange(pieces, order), order) == pieces


def test_document_middles(spark):
    folder = shared_path(spark, "input", uuid.uuid4().hex)
    documents(spark, TEXTS).write.parquet(f"{folder}/documents.parquet")
    found = middles.document_middles(spark, folder).collect()
    assert len(found) == len(TEXTS)
    for row in found:
        n, form, prefix, middle, output = expected(row.doc_id, TEXTS[row.doc_id])
        assert tuple(row) == (row.doc_id, n, form, prefix, middle, sha256(output), sha256(TEXTS[row.doc_id] or ""))
