"""Text quality by word rules and by how surprising a text is for its language."""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.session import write_table

from .character_model import CharacterModel, count_ngrams
from .word_model import pair_losses

SIGNS = list(b"#*$%&|<>")
BLANKS = list(b"\x20\x09\x0A\x0B\x0C\x0D")
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes], window: int = 5) -> int:
    """Number of words that lie in a run of ``window`` words found at least twice."""
    size = len(words) - window + 1
    if size < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(size, np.uint64)
    for i in range(window):
        runs = runs * MULTIPLIER + hashes[i:i + size]
    _, which, times = np.unique(runs, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[which] > 1)
    change = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + window, minlength=len(words) + 1)
    return int(np.count_nonzero(np.cumsum(change)))


def measure(text: bytes | None) -> tuple:
    """The ``MEASURES`` of one UTF-8 text."""
    text = text or b""
    words = text.split()
    octets = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), int(octets[:128].sum() + octets[192:].sum() - octets[BLANKS].sum()), int(octets[SIGNS].sum()),
            len(lines) - len(set(lines)), repeated_words(words))


def _within_band(measured: DataFrame, clean_rejected: float, typical_texts: int = 100) -> DataFrame:
    """``measured`` with ``inside``: whether ``log_perplexity`` is usual for the language and length.

    An average over more words varies less, with the root of their number, so
    distances from the language's median are compared after scaling by it.
    Their quartiles, which a minority of bad texts hardly moves, give the spread
    on either side; the normal distribution gives how many spreads hold all but
    ``clean_rejected`` of clean texts.  Topics and styles add to the spread of
    long texts, so it is taken from texts of similar length, and from all of the
    language as if these were ``typical_texts`` more.  Near copies with small
    edits lend each other evidence, so a large group of them lies low together;
    the lower limit therefore never rejects more than its half of ``clean_rejected``.
    """
    normal = NormalDist()
    reach = normal.inv_cdf(1 - clean_rejected / 2) / normal.inv_cdf(0.75)
    medians = (measured.where(~F.col("base_failed")).groupBy(F.col("lang").alias("median_of"))
               .agg(F.percentile_approx("log_perplexity", 0.5, 10_000).alias("median")))
    placed = (measured.join(medians, F.col("lang").eqNullSafe(F.col("median_of")), "left")
              .withColumn("distance", (F.col("log_perplexity") - F.col("median")) * F.sqrt("n_words"))
              .withColumn("length", F.floor(F.log2(F.greatest("n_words", F.lit(1))) / 2)))

    def bands(name, *by):
        q = F.percentile_approx("distance", [0.25, 0.5, 0.75, clean_rejected / 2], 10_000)
        return (placed.where(~F.col("base_failed")).groupBy(*[F.col(c).alias(f"{name}_{c}") for c in by])
                .agg(q.alias(name), F.count("*").alias(f"{name}_texts")))

    part = F.col("similar_texts") / (F.col("similar_texts") + typical_texts)
    low, middle, high = (part * F.col("similar")[i] + (1 - part) * F.col("all")[i] for i in range(3))
    return (placed.join(bands("all", "lang"), F.col("lang").eqNullSafe(F.col("all_lang")), "left")
            .join(bands("similar", "lang", "length"), F.col("lang").eqNullSafe(F.col("similar_lang"))
                  & (F.col("length") == F.col("similar_length")), "left")
            .withColumn("inside", F.coalesce(F.col("distance").between(
                F.least(middle - reach * (middle - low), F.col("all")[3]), middle + reach * (high - middle)), F.lit(True))))


def judge_quality(documents: DataFrame, least_words: int = 10, most_repeated: int = 20,
                  clean_rejected: float = 0.005) -> DataFrame:
    """Measures and verdict for every row of ``documents``.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols`` (characters of ``#*$%&|<>``), ``n_dup_lines``,
    ``n_repeat_words`` (words in repeated runs of five), ``base_failed`` (fewer
    than ``least_words`` words, or over ``most_repeated`` per cent repeated),
    ``log_perplexity`` and ``kept``.

    ``log_perplexity`` is the mean surprise at a pair of neighbouring words, by a
    model of all texts' word pairs and spelling; a pair's own occurrence is no
    evidence for it, nor are copies of the passage it stands in.  Each language
    has its own band, wide enough to reject only ``clean_rejected`` of its clean
    texts: texts below it repeat themselves, texts above it are hardly language.
    The band is set by the texts that pass the word rules, and is wider for
    short texts, whose averages vary more.

    NULL texts count as empty and fail; rows without a language share a band;
    repeated rows give repeated results; other columns are ignored; an empty
    table gives an empty result.
    """
    counts = count_ngrams(documents)
    texts = documents.select("doc_id", F.col("lang").cast("string").alias("lang"), "text")
    measured = write_table(
        pair_losses(texts, CharacterModel(counts), int(counts.sum()), measure, MEASURES)
        .withColumn("log_perplexity", F.col("loss") / F.greatest("n_words", F.lit(1)))
        .withColumn("base_failed", (F.col("n_words") < least_words)
                    | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))), "text_measures")
    return (_within_band(measured, clean_rejected)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    "log_perplexity", (~F.col("base_failed") & F.col("inside")).alias("kept")))
