"""Removal of repeated sequences against a brute-force version."""

from __future__ import annotations

import phreatic.llm.repeats as repeats
from tests.llm.rows import DOCUMENTS, WORD, documents, odd_texts, random_text


def expected(rows):
    first = {}
    split = [(doc_id, WORD.findall(text or "")) for doc_id, text in rows]
    for doc_id, words in split:
        for i in range(len(words) - 12):
            key = tuple(words[i : i + 13])
            if doc_id is not None:
                first[key] = min(first.get(key, doc_id), doc_id)
    left = []
    for doc_id, words in split:
        gone = set()
        for i in range(len(words) - 12):
            if doc_id is not None and first[tuple(words[i : i + 13])] < doc_id:
                gone.update(range(i, i + 13))
        left.append((doc_id, len(words), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(left, key=str)


def test_words_that_mirror_each_other_differ(spark):
    # Sequences of this shape have equal polynomial hashes modulo a power of two, whatever the base.
    word = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    mirrored = word.translate(str.maketrans("ab", "ba"))
    rows = documents(spark, [f"{one} " + " ".join(map(str, range(12))) for one in (word, mirrored, word)])
    left = {r.doc_id: r.text for r in repeats.remove_repeats(rows).collect()}
    assert left[1].startswith(mirrored) and left[2] == ""


def test_removal_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeats, "WINDOWS_TOGETHER", 500)
    passage, license_line = random_text(3, 60), random_text(4, 13)
    texts = odd_texts()
    texts += [random_text(i, 40) + passage + random_text(i + 1000, 40) for i in range(20, 40)]
    texts += [license_line + random_text(i, 5) + license_line for i in range(40, 45)]
    texts += [passage, passage[:200], random_text(2, 300), "a " * 40, "a " * 14]
    rows = [(i * 7 % 101, text) for i, text in enumerate(texts)]
    rows += [rows[15], (rows[16][0], passage), (None, passage), (-5, "a " * 13)]
    table = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], DOCUMENTS).repartition(3)
    found = repeats.remove_repeats(table).collect()
    assert sorted(((r.doc_id, r.n_words, r.text) for r in found), key=str) == expected(rows)
    for row in found:
        assert all(a.end < b.start for a, b in zip(row.spans, row.spans[1:], strict=False))
    assert repeats.remove_repeats(table.limit(0)).count() == 0
