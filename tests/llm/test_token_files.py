"""Coded token files by exact round trips, at odd sizes and over several parts."""

from __future__ import annotations

import os
import uuid
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import phreatic.llm.token_files as token_files
from phreatic.llm import entropy
from phreatic.session import shared_path
from tests.llm.rows import documents, odd_texts, random_text

TOKENS = "doc_id long, halves binary"


def packed(ids):
    return np.array(ids, dtype="<u4").tobytes()


def test_coder_returns_every_symbol(monkeypatch):
    monkeypatch.setattr(entropy, "SEGMENT", 1000)
    random = np.random.default_rng(3)
    for count, symbols in ((1, 1), (1, 9), (127, 2), (129, 300), (999, 70_000), (1001, 5), (20_011, 50_000)):
        ids = np.minimum(random.zipf(1.3, count), symbols) - 1
        shares = entropy.table(np.bincount(ids, minlength=symbols).tolist())
        assert shares.sum() == 1 << entropy.BITS and (shares[ids] > 0).all()
        words, begins, states = entropy.Coder(shares).encode(ids)
        assert (entropy.Coder(shares).decode(count, words, begins, states) == ids).all()
        assert len(begins) == -(-count // 1000)
    shares = np.bincount(ids) / len(ids)
    ideal = -len(ids) * (shares[shares > 0] * np.log2(shares[shares > 0])).sum() / 8
    assert words.nbytes + states.nbytes < 1.05 * ideal + states.nbytes
    assert entropy.table([10**17, 0, 1]).tolist() == [(1 << entropy.BITS) - 1, 0, 1]
    with pytest.raises(ValueError):
        entropy.table([1] * ((1 << entropy.BITS) + 1))


def test_files_keep_order_and_odd_ids(spark, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 100)
    random = np.random.default_rng(4)
    rows = [(i * 37 % 501 - 250, random.integers(0, 40, 1 + i % 60).tolist()) for i in range(501)]
    rows += [(None, [7]), (None, [8, 9]), (3, [1, 2, 3]), (3, [5] * 3000), (2**62, [50_256, 70_000])]
    path, merging = shared_path(spark, "tokens", uuid.uuid4().hex), "spark.sql.adaptive.coalescePartitions.enabled"
    # So small a table would otherwise be written by one task.
    spark.conf.set(merging, "false")
    token_files.write_tokens(spark.createDataFrame([(i, token_files.halves(np.array(ids))) for i, ids in rows], TOKENS).repartition(7), path)
    spark.conf.unset(merging)
    found = sorted(token_files.read_tokens(spark, path).collect(), key=lambda r: r.start)
    assert sorted(((r.doc_id, r.ids) for r in found), key=str) == sorted(((i, bytearray(packed(x))) for i, x in rows), key=str)
    assert [r.doc_id for r in found] == [None, None, *sorted(i for i, _ in rows if i is not None)]
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    assert spark.read.parquet(f"{path}/blocks").select("part").distinct().count() > 1


def test_damage_is_noticed_and_empty_tables_stay_empty(spark):
    path, damaged, empty = (shared_path(spark, "tokens", uuid.uuid4().hex) for _ in range(3))
    token_files.write_tokens(spark.createDataFrame([(1, token_files.halves(np.arange(50)))], TOKENS), path)
    spark.read.parquet(f"{path}/frequencies").write.parquet(f"{damaged}/frequencies")
    changed = spark.read.parquet(f"{path}/blocks").withColumn("checksum", F.col("checksum") + 1)
    changed.write.parquet(f"{damaged}/blocks")
    with pytest.raises(Exception, match="damaged block"):
        token_files.read_tokens(spark, damaged).collect()
    token_files.write_tokens(spark.createDataFrame([], TOKENS), empty)
    assert token_files.read_tokens(spark, empty).count() == 0


def test_stored_documents(spark):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    texts = [*odd_texts(), *(random_text(i, 50) for i in range(60)), "a <|endoftext|> b"]
    folder = shared_path(spark, "input", uuid.uuid4().hex)
    documents(spark, texts).repartition(6).write.parquet(f"{folder}/documents.parquet")
    found = {r.doc_id: r for r in token_files.stored_documents(spark, folder).collect()}
    start = 0
    for i, text in enumerate(texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), zlib.crc32(packed(ids)))
        start += len(ids)
    assert len(found) == len(texts)
