"""Components of near copies against all pairs compared in plain Python."""

from __future__ import annotations

import random
from itertools import combinations

import phreatic.llm.near_copies as near_copies
from tests.llm.rows import WORD, documents, odd_texts, random_text


def expected(texts):
    sets = []
    for text in texts:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = WORD.findall(lowered)
        sets.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def edited(text, seed, edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def test_components_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "PART_DOCUMENTS", 15)
    base, other, passage = random_text(1, 200), random_text(2, 60), random_text(3, 40)
    texts = [*odd_texts(), "A b C d", "one", "ONE", "a b c d e", "a b c d f"]
    texts += [edited(base, i, i % 9) for i in range(60)]
    texts += [edited(other, i, i % 3) for i in range(20)]
    texts += [passage + random_text(100 + i, n) for i, n in enumerate([0, 2, 4, 6, 8, 10, 12, 14, 60, 90] * 2)]
    chain = other
    for i in range(12):
        chain = edited(chain, 500 + i, 1)
        texts.append(chain)
    random.Random(4).shuffle(texts)
    wanted = expected(texts)
    rows = near_copies.near_copy_groups(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == wanted and len(rows) == len(texts)
    kept = near_copies.one_of_each_group(documents(spark, texts))
    assert {r.doc_id for r in kept.collect()} == {group for _, group in wanted.values()}


def test_tasks_stay_small_when_texts_share_passages_but_do_not_link(spark, monkeypatch):
    compare = near_copies._outlier_links

    def bounded(group):
        if group.num_rows > 100:
            raise ValueError(f"{group.num_rows} documents in one task")
        return compare(group)

    monkeypatch.setattr(near_copies, "PART_DOCUMENTS", 30)
    monkeypatch.setattr(near_copies, "_outlier_links", bounded)
    rng = random.Random(5)
    passages = [random_text(200 + i, 20) for i in range(12)]
    texts = ["".join(rng.sample(passages, 5)) for _ in range(300)]
    texts += [edited(texts[i], i, 2) for i in range(0, 60, 2)]
    texts += [passages[0] + " ".join(rng.sample(passages[1:], 3)) for _ in range(100)]
    wanted = expected(texts)
    rows = near_copies.near_copy_groups(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == wanted


def test_odd_tables(spark):
    assert near_copies.near_copy_groups(documents(spark, [])).count() == 0
    assert near_copies.near_copy_groups(documents(spark, ["", None])).count() == 2
    rows = [(1, "x y z"), (1, "x y z"), (None, "x y z"), (None, None)]
    found = near_copies.near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((tuple(r) for r in found), key=str) == [(1, 1, 1), (1, 1, 1), (None, 0, None), (None, 1, 1)]
