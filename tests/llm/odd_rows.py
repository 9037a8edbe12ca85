"""Small made-up rows with nulls, blanks, repeats and clashing columns."""

from __future__ import annotations

import random

DOCS_SCHEMA = "doc_id long, text string, source string, size long, verdict string"


def odd_texts() -> list[str | None]:
    """Texts invented for the tests."""
    rng = random.Random(5)
    words = [f"{a}{b}" for a in "bcdfglmnprst" for b in ("an", "el", "ir", "on", "us", "eta", "ora")]
    prose = lambda n: "\n".join(" ".join(rng.choice(words) for _ in range(min(9, n - i))) for i in range(0, n, 9))
    long = prose(30_000)
    base = prose(120)
    return [
        None, "", " \t\n", "one", "Two words", prose(40), prose(40), base, base, base, base + " more", base.upper(), "a" * 5_000,
        "same line here\n" * 40, long, prose(25) + "\u00e9\u4e2d\U0001f600 \u00a0x", "x\r\ny\x0bz\x0c" + prose(30), "### $$$ " * 20,
        "<|endoftext|> I'll say 's' 42", *[prose(rng.randrange(1, 300)) for _ in range(60)],
    ]


def odd_docs(spark):
    texts = odd_texts()
    rows = [(i * 3, t, (None, "a", "b", "b", "\U0001f600", "")[i % 6], 7, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[5:9] + [(None, "no id here", "a", 1, None)], DOCS_SCHEMA)
