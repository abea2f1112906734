"""Repeated passages against a count of every window, on made-up rows."""

from collections import Counter

import numpy as np
import pytest

from staylake.llm import repeated_passages

SCHEMA = "doc_id long, text string, body string, text_hash int, first int"


def prose(seed, words):
    pick = np.random.default_rng(seed)
    return " ".join("".join(chr(97 + c) for c in pick.integers(0, 6, pick.integers(1, 9))) for _ in range(words))


def brute_force(texts, length):
    """Removed runs and remaining bytes of every text."""
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    found = []
    for text in texts:
        bad = np.zeros(len(text) + 2, bool)
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                bad[i + 1:i + length + 1] = True
        edges = np.flatnonzero(np.diff(bad.astype(int))).tolist()
        found.append(([*zip(edges[::2], edges[1::2])], bytes(b for b, x in zip(text, bad[1:]) if not x)))
    return found


def compare(spark, texts, length, partitions=3):
    rows = [(i if i % 7 else None, t, "clash", 1, 2) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    got = [(r.doc_id, r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept))
           for r in repeated_passages.cut_repeats(documents, length).collect()]
    raw = [(t or "").encode() for t in texts]
    expected = [(row[0], len(t), spans, kept) for row, t, (spans, kept) in zip(rows, raw, brute_force(raw, length))]
    order = lambda r: (r[0] is None, r[0] or 0, r[3], r[1])
    assert sorted(got, key=order) == sorted(expected, key=order)


def test_shared_passages_of_every_kind(spark):
    passage, other = prose(1, 160), prose(2, 160)
    texts = [prose(i, 120) for i in range(10, 20)]
    texts += [f"{prose(i, 10)} {passage} {prose(i + 50, 10)}" for i in range(20, 30)]
    texts += [
        passage[:399], passage[:400], passage[:401], passage[100:], passage[1:450] + other, passage[-300:] + other[:300],
        passage[-300:] + other[:200] + "!", other[:250] + passage[:250], other[:250] + passage[:250],  # exact copies
        f"{other} {prose(3, 20)} {other}", passage.replace("a", "b", 1), passage[:300] + "É" + passage[300:],
        "é" * 450, "x" * 1200, "x" * 400, "ab" * 300, "", None, " ", "short", "short", None]
    compare(spark, texts, 400)


def test_many_copies_with_different_surroundings(spark):
    """One passage in most texts, cut at other places each time, over many buckets."""
    passage = prose(5, 400)
    cuts = np.random.default_rng(6).integers(0, 900, 150).tolist()
    texts = [prose(100 + i, 6) + passage[c:c + 500 + i] + prose(300 + i, 6) for i, c in enumerate(cuts)]
    compare(spark, texts + [prose(i, 50) for i in range(20)], 400, partitions=16)


def test_long_text_is_read_in_blocks(monkeypatch):
    text = prose(8, 2000).encode()

    def picks():
        found = {}
        for start, part, windows, begins, chosen in repeated_passages.stretches(text, 400, 50):
            assert text[start:start + len(part)] == part
            sizes = np.diff(begins, append=len(windows))
            assert sizes.max() <= 50
            found.update(zip((windows + start).tolist(), (np.repeat(chosen, sizes) + start).tolist()))
        assert sorted(found) == list(range(len(text) - 399))
        assert all(w <= pick < w + 50 for w, pick in found.items())
        return found

    whole = picks()
    monkeypatch.setattr(repeated_passages, "BLOCK", 1000)
    assert picks() == whole


def test_no_documents(spark):
    assert repeated_passages.cut_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
