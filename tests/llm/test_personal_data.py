"""Personal data against the plain patterns, and identifiers learned from labels."""

from __future__ import annotations

import re

from phreatic.llm.personal_data import find_entities, personal_data
from tests.llm.rows import documents, odd_texts

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Addresses and numbers made up for the test.
TEXTS = [
    "é a.b@c-d.e_x@y.z\U0001f600 q@r q@r.s. @a.b x@y.1.2..3",
    "1.2.3.4.5.6.7.8 999.1.1.1 256.1.1.1.1 001.002.003.004 1.2.3 99999999999999999999.1.1.1",
    "4111 1111 1111 1111 4111-1111-1111-1112 4111  1111 41111111111111110000 5 55 0000000000000000",
    "call +1 (743) 555-3824, +12 or +1234567890123456 +1..........2 ++44 20 7946 0958. +1 234 567 8 ",
    "mail@x.org" * 50 + " " + "9" * 3000 + "." + "a" * 3000 + "@" + "b." * 3000,
]


def expected(text):
    found = []
    for kind, pattern in PLAIN.items():
        for match in re.finditer(pattern, text or ""):
            value = match[0]
            digits = [int(d) for d in value if "0" <= d <= "9"]
            if kind == "ip" and max(map(int, value.split("."))) > 255:
                continue
            if kind == "card":
                doubled = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
                if not 16 <= len(digits) <= 19 or doubled % 10:
                    continue
            if kind == "phone" and not 8 <= len(digits) <= 15:
                continue
            found.append((kind, match.start(), match.end(), value))
    return found


def test_entities_equal_the_plain_patterns(spark):
    texts = [*TEXTS, *odd_texts()]
    rows = {r.row.doc_id: [tuple(e) for e in r.entities] for r in find_entities(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert rows[i] == expected(text), i
    assert sum(map(len, rows.values())) > 30


def test_labels_that_announce_known_entities_find_others(spark):
    # Labels and identifiers made up for the test.
    texts = [f"Contact: user{i}@mail.example or note: something{i}" for i in range(12)]
    texts += ["é contact: ZX-99817-Q and note: 123456789", "contact: nobody", None]
    rows = {r.doc_id: r for r in personal_data(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    assert [tuple(e) for e in rows[12].learned] == [("labelled", 11, 21, "ZX-99817-Q")]
    assert all(not rows[i].learned for i in rows if i != 12)
    assert personal_data(documents(spark, [])).count() == 0


def test_prose_contexts_are_learned_and_support_others(spark):
    # Sentences, addresses and identifiers made up for the test.
    codes = [f"KD-{70000 + i}-X" for i in range(10)]
    texts = [f"You can reach me under user{i}@mail.example" for i in range(50)]
    texts += [f"You can reach me under {code}." for code in codes]
    texts += [f"So my account number is {code}" for code in codes]
    texts += ["So my account number is QQ-123456", "The parcel weighs 1234567 grams"]
    rows = {r.doc_id: [e.value for e in r.learned] for r in personal_data(documents(spark, texts)).collect()}
    assert [rows[50 + i] for i in range(10)] == [[code] for code in codes]
    assert rows[70] == ["QQ-123456"] and rows[71] == []
