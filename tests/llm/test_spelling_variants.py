"""Spelling variants against a comparison of all words, on made-up rows."""

from collections import Counter

import numpy as np

from staylake.llm import spelling_variants as sv


def is_near(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(counts, least_length=5, least_count=3):
    words = {w: n for w, n in counts.items() if len(w) >= least_length and n >= least_count}
    near = {w: [v for v in words if is_near(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def grouped(spark, counts):
    rows = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = sv.spelling_variants(rows).select("word", "form", "root", "n", "n_near", "form_n").collect()
    assert len(got) == len({r.word for r in got})
    return {tuple(r) for r in got}


def test_random_words_equal_comparison_of_all_pairs(spark):
    pick = np.random.default_rng(3)
    words = {"".join("abé"[c] for c in pick.integers(0, 3, size)) for size in pick.integers(4, 9, 900)}
    counts = {w: int(pick.integers(1, 60)) for w in sorted(words)}
    assert grouped(spark, counts) == brute_force(counts)


def test_chains_ties_and_repeated_letters(spark):
    counts = {"colour": 400, "color": 100, "colon": 20, "colin": 5, "colom": 20, "aaaaa": 9, "aaaaaa": 4, "aaaaaaa": 3,
              "abcde": 8, "abcdf": 8, "abcdg": 4, "bcdea": 50, "house": 2, "houses": 90, "mouse": 3, "größe": 30,
              "grösse": 10, "große": 61, "word": 99}
    got = grouped(spark, counts)
    assert got == brute_force(counts)
    assert {r[0]: r[2] for r in got}["colin"] == "colour"


def test_counts_equal_a_plain_count(spark):
    texts = ["The THE the", "Ärger ärger ÄRGER", "a1b_c-d", None, "", "ß÷x", "long " * 50_000, "don't"]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(0, texts[0], 1), (None, "the", 1)]
    got = sv.count_words(spark.createDataFrame(rows, "doc_id long, text string, n int").repartition(3)).collect()
    expected = Counter()
    for _, text, _ in rows:
        lowered = (text or "").encode().lower().decode()
        expected.update("".join(c if "a" <= c <= "z" or "À" <= c <= "ÿ" else " " for c in lowered).split())
    assert {r.word: r.n for r in got} == expected


def test_nothing_to_compare(spark):
    assert grouped(spark, {"word": 3}) == set()
    assert sv.count_words(spark.createDataFrame([], "text string")).count() == 0
