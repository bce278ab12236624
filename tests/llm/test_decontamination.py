"""Leaks against a brute-force search over every window."""

from __future__ import annotations

import re
import string

from phreatic.llm.decontamination import find_leaks, without_leaks
from tests.llm.rows import documents, odd_texts, random_text


def shingles(text):
    words = re.sub(f"[{re.escape(string.punctuation)}\t\n\r\x0b\x0c]", " ", (text or "").lower()).split(" ")
    words = [word for word in words if word]
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def expected(texts, items):
    owners = {}
    for item_id, text in items:
        for shingle in shingles(text):
            owners.setdefault(shingle, set()).add(item_id)

    def weight(shingle):
        return 0.5 if len(owners[shingle]) > 1 else 1.0

    found = {}
    for doc_id, text in enumerate(texts):
        own = shingles(text)
        for item_id, item in items:
            wanted = shingles(item)
            for start in range(1 - len(wanted), len(own)) if wanted else ():
                window = set(own[max(start, 0) : start + len(wanted)])
                # A shingle of several items counts half only where the item has it.
                both = sum(map(weight, window & set(wanted)))
                total = len(window - set(wanted)) + sum(map(weight, set(wanted)))
                similarity = max(both / total, len(window & set(wanted)) / len(window | set(wanted)))
                if similarity >= 0.75:
                    found[doc_id, item_id] = max(found.get((doc_id, item_id), 0), similarity)
    return found


def test_leaks_equal_brute_force(spark):
    base = [random_text(100 + i, 40).replace("\n", " ") for i in range(6)]
    passage = random_text(50, 12)
    items = [*enumerate(base), (6, base[0] + passage), (7, base[1] + passage), (8, "too short"), (9, None)]
    around = random_text(7, 60)
    changed = base[2].split()
    changed[3] = "other"
    texts = [
        *odd_texts()[:10],
        around + base[0] + around,
        base[1].upper().replace(" ", ",\n", 5),
        around + " ".join(changed) + " " + around,
        around + " ".join(base[3].split()[:20]) + " " + around,
        base[4] + base[5] + passage,
        base[0] + passage,
        around + base[0] + around,
        " ".join(base[5].split()[3:]) + " " + around,
    ]
    table = documents(spark, texts)
    bench = spark.createDataFrame(items, "item_id long, text string")
    leaks = {(r.doc_id, r.item_id): round(r.similarity, 9) for r in find_leaks(table, bench).collect()}
    wanted = {key: round(value, 9) for key, value in expected(texts, items).items()}
    assert leaks == wanted and len(leaks) >= 7
    kept = without_leaks(table, bench)
    assert {r.doc_id for r in kept.collect()} == {*range(len(texts))} - {doc_id for doc_id, _ in leaks}
    assert kept.columns == table.columns
    assert find_leaks(table.limit(0), bench).count() == find_leaks(table, bench.limit(0)).count() == 0


def test_changed_copy_of_an_item_under_two_ids_is_a_leak(spark):
    words = [f"word{i}" for i in range(48)]
    bench = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words))], "item_id long, text string")
    words[24] = "other"
    table = documents(spark, ["before " * 9 + " ".join(words) + " after" * 9, "nothing of it"])
    leaks = {(r.doc_id, r.item_id): (r.start, round(r.similarity, 9)) for r in find_leaks(table, bench).collect()}
    assert leaks == {(0, 1): (9, round(39 / 49, 9)), (0, 2): (9, round(39 / 49, 9))}
    assert [r.doc_id for r in without_leaks(table, bench).collect()] == [1]
