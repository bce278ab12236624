"""The draw towards a target against plain Python over every feature."""

from __future__ import annotations

import hashlib
import math
import re
import uuid
import zlib
from collections import Counter

import phreatic.llm.resampling as resampling
from phreatic.session import shared_path
from tests.llm.rows import documents, odd_texts, random_text


def features(text, longest):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return words, [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(texts, target, draw):
    def bucket(feature):
        return zlib.crc32(feature.encode()) % draw.buckets

    split = {doc_id: features(text, draw.longest_run) for doc_id, text in texts}
    source = Counter(bucket(f) for _, found in split.values() for f in found)
    wanted = Counter(bucket(f) for text in target for f in features(text, draw.longest_run)[1])
    all_source, all_wanted = source.total() + draw.buckets, wanted.total() + draw.buckets
    rows = {}
    for doc_id, (words, found) in split.items():
        gains = [
            math.floor(1000 * math.log((wanted[b] + 1) * all_source / ((source[b] + 1) * all_wanted)))
            for b in map(bucket, found)
        ]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{draw.seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc_id] = [len(words), len(found), weight, score, None]
    order = sorted((i for i in rows if rows[i][0] >= draw.least_words), key=lambda i: (-rows[i][3], i))
    for rank, doc_id in enumerate(order[: draw.percent * len(order) // 100]):
        rows[doc_id][4] = rank + 1
    return rows


TEXTS = [*odd_texts(), *(random_text(i, 15 + i % 12) for i in range(200)), "A-b_C 9\x00é\x7fz~Ü{" * 9]
TARGET = [random_text(3, 40), random_text(500, 200), None, ""]


def test_draw_equals_plain_python(spark, monkeypatch):
    monkeypatch.setattr(resampling, "PART_CHARACTERS", 50)
    monkeypatch.setattr(resampling, "KNOWN_FEATURES", 30)
    target = spark.createDataFrame([(text,) for text in TARGET], "text string")
    for draw in (resampling.Draw(), resampling.Draw(longest_run=3, buckets=500, least_words=18, percent=35, seed=3)):
        found = resampling.resampled(documents(spark, TEXTS).repartition(5), target, draw).collect()
        rows = {r.doc_id: [r.n_words, r.n_features, r.weight, r.score, r["rank"]] for r in found}
        assert len(found) == len(TEXTS) and rows == expected(enumerate(TEXTS), TARGET, draw)


def test_odd_tables_and_columns(spark):
    target = spark.createDataFrame([(1, TARGET[0])], "row int, text string")
    long = random_text(1, 30)
    rows = [(None, long, 5, "a"), (4, long, 6, "b"), (4, long, 7, "c"), (5, "few words", 8, "d")]
    table = spark.createDataFrame(rows, "doc_id long, text string, weight int, _part string")
    found = resampling.resampled(table, target, resampling.Draw(percent=100)).collect()
    assert sorted((r.weight, r._part) for r in found) == [(5, "a"), (6, "b"), (7, "c"), (8, "d")]
    by_weight = {r.weight: r for r in found}
    assert by_weight[5]["score"] is None and by_weight[5]["rank"] is None and by_weight[8]["rank"] is None
    assert {by_weight[6]["rank"], by_weight[7]["rank"]} == {1, 2}
    assert resampling.resampled(table.limit(0), target).count() == 0
    assert resampling.resampled(table, target.limit(0)).count() == 4


def test_documents_like_benchmark(spark):
    folder = shared_path(spark, "input", uuid.uuid4().hex)
    documents(spark, TEXTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(enumerate(TARGET)), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    wanted = expected(enumerate(TEXTS), TARGET, resampling.Draw())
    found = resampling.documents_like_benchmark(spark, folder).collect()
    assert {r.doc_id: [r.n_words, r.n_features, r.weight, r.score, r["rank"]] for r in found} == wanted
    assert max(r["rank"] or 0 for r in found) >= 10
