"""Operators leave a caller's columns alone, whatever they are called."""

from __future__ import annotations

import uuid

import pytest

from phreatic.llm import middles, near_copies, personal_data, quality, repeats, resampling, secrets, toxicity, warc
from phreatic.llm.decontamination import without_leaks
from phreatic.session import shared_path
from tests.llm.rows import random_text

# Names that operators give to their results or use on the way.
NAMES = (
    "host n_words word_chars kept host_rate soft_failed found_spans found_blob blob spans has_card row_key found_ip "
    "row_bucket bucket digest row text_ entities learned new_key score rank weight _part form set_id component_id "
    "known_id copy hash n_shingles response copies value buckets before candidate label halves window item_id"
).split()


@pytest.fixture(scope="module")
def table(spark):
    # The token is made up for the test.
    texts = [random_text(i, 80) + (" token = abcdef123456" if i % 2 else "") for i in range(6)]
    rows = [(i, text, "src", *(f"{name}{i}" for name in NAMES)) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, ["doc_id", "text", "source", *NAMES])


def unchanged(result, ids=range(6)):
    rows = result.select("doc_id", *NAMES).collect()
    return sorted(tuple(row) for row in rows) == [(i, *(f"{name}{i}" for name in NAMES)) for i in ids]


def test_stages_keep_all_columns(spark, table):
    ledger = shared_path(spark, "secrets", uuid.uuid4().hex)
    bench = table.limit(1).select("item_id", "text", "hash")
    first = bench.select("text").first().text
    left = [r.doc_id for r in table.collect() if r.text != first]
    for result, ids in (
        (quality.good_documents(table), range(6)),
        (near_copies.one_of_each_group(table), range(6)),
        (without_leaks(table, bench), left),
        (secrets.redact_secrets(table, ledger), range(6)),
    ):
        assert result.columns == table.columns and unchanged(result, ids)


def test_results_do_not_replace_columns(spark, table):
    ledger = shared_path(spark, "secrets", uuid.uuid4().hex)
    machine = toxicity.learn(table, spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int"), "toxic")
    for result, added in (
        (quality.quality_verdicts(table), "n_words_"),
        (secrets.secret_findings(table, "doc_id", ledger), "spans_"),
        (personal_data.personal_data(table), "learned_"),
        (repeats.remove_repeats(table), "n_words_"),
        (toxicity.toxicity_scores(table, machine), "score_"),
        (resampling.resampled(table, table), "rank_"),
        (middles.fill_in_middle(table), "form_"),
    ):
        assert added in result.columns and unchanged(result)


def test_archives_take_pages_with_other_columns(spark, table):
    path = shared_path(spark, "archives", uuid.uuid4().hex)
    pages = table.withColumnsRenamed({"doc_id": "page_id", "text": "html", "source": "url"})
    warc.write_archives(pages, path)
    assert warc.read_archives(spark, path).count() == 6
