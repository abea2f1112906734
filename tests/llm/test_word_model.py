"""The word-pair model against plain counting, on texts made up for the tests."""

from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from staylake.llm.character_model import CharacterModel, count_ngrams
from staylake.llm.word_model import BUCKET_BYTES, CLASSES, count_pairs, pair_losses

PHRASES = ["the old mill", "near a wide river", "where small boats wait", "for rain and wind", "children watch them", "from stone bridges"]


SYLLABLES = ["ba", "do", "fi", "ku", "le", "mo", "ni", "po", "ra", "su", "ti", "vo"]
# 144 fixed pairs of invented words.
COUPLES = [f"{a}{b}n {b}{a}rt" for a in SYLLABLES for b in SYLLABLES]


def prose(seed, phrases, known=PHRASES):
    return " ".join(np.random.default_rng(seed).choice(known, phrases))


def losses(spark, texts, size=1):
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string").repartition(3, "id")
    spelling = CharacterModel(count_ngrams(table))
    found = pair_losses(table, spelling, size, lambda t: (len((t or b"").split()),), ["n"]).collect()
    assert sorted((r.id, r.n) for r in found) == [(i, len((t or "").split())) for i, t in enumerate(texts)]
    return {r.id: r.loss for r in found}, spelling


def test_losses_match_plain_counting(spark):
    texts = [prose(i, 5 + i) for i in range(12)] + [None, "", "  ", "alone", "été à Évian", prose(3, 8), "mill river the wind"]
    found, spelling = losses(spark, texts)

    def pairs(text):
        words = [b"", b"", *(text or "").encode().split()]
        return list(zip(words, words[1:], words[2:]))

    after = defaultdict(set)
    for text in texts:
        for before, left, right in pairs(text):
            after[left, right].add(xxhash.xxh3_64_intdigest(before) % CLASSES)
    n = Counter(map(len, after.values()))
    y = n[1] / (n[1] + 2 * n[2])
    discount = [0] + [min(max(k - (k + 1) * y * n[k + 1] / n[k], 0.1), k - 0.1) if n[k] else 0.5 for k in (1, 2, 3)]
    total = sum(k * times for k, times in n.items())
    free = sum(discount[min(k, 3)] * times for k, times in n.items()) / total
    for i, text in enumerate(texts):
        expected = 0
        for _, left, right in pairs(text):
            others = len(after[left, right]) - 1
            spelled = np.exp(-np.rint(spelling.spell([left, right]).sum()))
            expected -= np.log((others - discount[min(others, 3)]) / total + free * spelled)
        assert found[i] == pytest.approx(expected, rel=1e-4), text


def test_senseless_order_is_more_surprising_and_copies_are_no_evidence(spark):
    made = [prose(i, 50, COUPLES) for i in range(60)]
    shuffled = [" ".join(np.random.default_rng(i).permutation(t.split())) for i, t in enumerate(made[:5])]
    found, _ = losses(spark, made + shuffled + [shuffled[0]] * 40)
    assert min(found[60 + i] / found[i] for i in range(5)) > 1.2


def test_frequent_pairs_share_their_bucket_between_copies(spark):
    texts = [prose(i, 10) for i in range(30)] + ["la " * 5000] * 4
    found, _ = losses(spark, texts, size=7 * BUCKET_BYTES)
    assert len({found[i] for i in range(30, 34)}) == 1 and all(np.isfinite(v) and v > 0 for v in found.values())
    assert losses(spark, [])[0] == {}


def test_pairs_that_follow_one_word_only_take_no_room_in_the_model(spark):
    once = " ".join(f"word{i}" for i in range(20_000))
    row = count_pairs(spark.createDataFrame([(once,), (once,)], "text string"), 1).first()
    assert row.single == 20_000 and row.asked == 40_000 and sum(map(len, row["keys"] + row["counts"])) < 100
