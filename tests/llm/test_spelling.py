"""Spelling variants against comparing all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from driveline.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(texts):
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    forms, rows = {}, {}
    for w, n in words.items():
        near = sorted((-words[v], v) for v in words if one_edit(w, v))
        form = near[0][1] if near and -near[0][0] >= 5 * n else None
        forms[w], rows[w] = form, [n, len(near), words.get(form)]
    for w, row in rows.items():
        root = w
        while forms[root]:
            root = forms[root]
        rows[w] = (w, forms[w], root, *row)
    return set(rows.values())


def made_up_words(seed, letters, count):
    rng = random.Random(seed)
    words = ["".join(rng.choice(letters) for _ in range(rng.randrange(6, 10))) for _ in range(count)]
    for w in words[: count // 2]:
        i = rng.randrange(len(w))
        words += [w[:i] + w[i + 1 :], w[:i] + rng.choice(letters) + w[i:], w[:i] + rng.choice(letters) + w[i + 1 :]]
    return words


@pytest.mark.parametrize("part_words", [10, 100_000])
def test_variants_equal_all_pairs(spark, monkeypatch, part_words):
    monkeypatch.setattr(spelling, "PART_WORDS", part_words)
    rng, texts = random.Random(9), [None, "", " 12 ", "aaaaaa" * 100 + " " + "aaaaaa" * 100 + "b"] * 5
    for w in made_up_words(4, "abé", 60) + made_up_words(5, "abcdefgh", 60):
        texts += [" ".join([w.upper() if rng.random() < 0.2 else w] * rng.choice((1, 5, 30, 160, 900)))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n long")
    got = [tuple(r) for r in spelling.spelling_variants(docs).collect()]
    want = plain_variants(texts)
    assert len(got) == len(set(got)) == len(want) and set(got) == want
    assert sum(r[1] is not None and r[1] != r[2] for r in want) > 0
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
