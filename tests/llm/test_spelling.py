"""Spelling variants against comparing all words, on words made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from kegline.llm import spelling


def one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(words, times=5):
    counts = {w: n for w, n in Counter(w for w in words if w and len(w) >= 6).items() if n >= 5}
    found = {}
    for w, n in counts.items():
        near = [v for v in counts if one_letter_apart(w, v)]
        form = min(near, key=lambda v: (-counts[v], v), default=None)
        found[w] = (form if form and counts[form] >= times * n else None, n, len(near))
    roots = {}
    for w in found:
        root = w
        while found[root][0]:
            root = found[root][0]
        roots[w] = root
    return {w: (form, roots[w], n, near, counts.get(form)) for w, (form, n, near) in found.items()}


def occurrences(spark, words):
    return spark.createDataFrame([(w, i, "x") for i, w in enumerate(words)], "word STRING, n INT, near STRING")


def found(df):
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in df.collect()}


@pytest.mark.parametrize("limit", [20, 1])
def test_equals_comparing_all_words(spark, monkeypatch, limit):
    monkeypatch.setattr(spelling, "SHORT_LIST", limit)  # the dictionary is larger with shorter lists
    rng = random.Random(limit)
    syllables = ["an", "tion", "é", "aaa", "b", "er"]
    words = [None, "", "short"]
    for _ in range(250):
        word = "".join(rng.choices(syllables, k=rng.randint(3, 6)))
        words += [word] * rng.choice([4, 5, 30, 200])
        at = rng.randrange(len(word))
        words += [word[:at] + rng.choice(["", "a", "zz"]) + word[at + 1:]] * rng.choice([5, 6])
    expected = brute_force(words)
    assert sum(v[0] is not None for v in expected.values()) > 50
    assert found(spelling.variants(occurrences(spark, words))) == expected


def test_forms_are_followed_to_the_last(spark):
    steps = ["colours", "colour", "colouru", "colouruv", "colouruvw"]
    words = [w for i, w in enumerate(steps) for _ in range(5 ** (i + 1))]
    got = found(spelling.variants(occurrences(spark, words)))
    assert {w: v[1] for w, v in got.items()} == brute_force_roots(words)


def brute_force_roots(words):
    return {w: v[1] for w, v in brute_force(words).items()}


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Été d'AVRIL\n2x", "w"), (2, None, "w"), (3, "", "w")], "doc_id INT, text STRING, word STRING")
    assert [r["word"] for r in spelling.words_in(docs).collect()] == ["Été", "d", "avril", "x"]


def test_no_words(spark):
    assert spelling.variants(occurrences(spark, [None, "", "abc"])).count() == 0


def test_too_short_words_are_refused(spark):
    with pytest.raises(ValueError):
        spelling.variants(occurrences(spark, ["abc"]), min_letters=3)
