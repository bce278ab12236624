"""Documents made up for the tests: odd, empty, repeated and random texts."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def random_text(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return "".join(
        "".join(rng.choices("abcdeé", k=rng.randint(2, 7))) + rng.choice([" ", " ", " ", " ", "\n"]) for _ in range(words)
    )


def odd_texts() -> list[str | None]:
    return [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "a b c d",
        "a b c a b c a b c",
        "x\x1cy z\u00a0w \u2028 end\u3000",
        "same line\nsame line\n\n  \nsame line\nother # line $$ |",
        "a" * 5000,
        "\U0001f600 é\u0301 ß\n" * 40,
        random_text(1, 20_000),
        random_text(2, 300),
        random_text(2, 300),
    ]


def documents(spark, texts):
    rows = [(i, text, "en", f"src{i % 3}", len(text or "")) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)
