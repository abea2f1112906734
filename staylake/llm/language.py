"""Language of a text by how well samples of each language help to compress it."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrow import batch_function

LETTER = regex.compile(r"\p{L}")
NO_LETTERS = regex.compile(r"[\W\d_]+")
UNKNOWN = "und"


def plain(text: str) -> str:
    """Lower-case words of a text with single blanks between and around them."""
    return NO_LETTERS.sub(" ", f" {text.lower()} ")


def sample_languages(labelled: DataFrame, passages: int = 240, length: int = 400) -> dict[str, bytes]:
    """Sample text of every language in ``labelled`` (``doc_id``, ``text``, ``lang``), commonest first.

    About ``passages`` documents of each language are chosen by hash, each in
    proportion to its language, and give one passage of ``length`` characters
    from a place that the hash picks too.  Spark's driver receives at most twice
    that many passages per language.  Rows without language or text are not used.
    """
    rows = labelled.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"),
                           F.xxhash64("doc_id", "text").alias("order")).where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()}
    if not sizes:
        return {}
    size = F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair])[F.col("lang")]
    place = F.shiftrightunsigned("order", 1)
    start = place % F.greatest(F.length("text") - length + 1, F.lit(1)) + 1
    chosen = (rows.where(place / float(1 << 63) * size < passages)
              .select("lang", "order", F.substr("text", start.cast("int"), F.lit(length)).alias("passage"))
              .orderBy("order", "lang", "passage").limit(2 * passages * len(sizes)).collect())
    return {lang: " ".join(plain(r.passage) for r in chosen if r.lang == lang).encode() for lang in sizes}


class Compressors:
    """One compressor per language, primed with that language's sample."""

    def __init__(self, samples: dict[str, bytes], level: int, block: int):
        self.languages = [lang for lang in samples if samples[lang].strip()]
        self.block = block
        self.by_language = []
        for lang in self.languages:
            primer = zstandard.ZstdCompressionDict(samples[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            primer.precompute_compress(level=level)
            self.by_language.append(zstandard.ZstdCompressor(dict_data=primer, write_content_size=False))

    def sizes(self, text: str) -> np.ndarray:
        """Compressed bytes of all words of a text per language.

        A long text is compressed in blocks, each starting from the sample
        again; otherwise it would soon serve as its own sample.
        """
        data = plain(text).encode()
        blocks = [data[i:i + self.block] for i in range(0, len(data), self.block)]
        return np.array([sum(len(c.compress(b)) for b in blocks) for c in self.by_language], float)


def language_of(text, samples: dict[str, bytes], margin: float = 0.005, level: int = 6, block: int = 2000):
    """Column ``struct<lang, score, accepted>`` for a text column.

    ``lang`` is the language whose sample gives the smallest size (the
    first in ``samples`` among equals).  ``score`` is the share of that language when every
    language weighs by how closely it compresses.  ``accepted`` is false where
    the second best is within ``margin`` of the best (as a share of its size).
    A text that is NULL or has no letter, or any text when there are no
    samples, gets ``und``, score 0 and is not accepted.
    """
    def start():
        compressors = Compressors(samples, level, block)

        def classify(text):
            if text is None or not compressors.languages or not LETTER.search(text):
                return UNKNOWN, 0.0, False
            sizes = compressors.sizes(text)
            best = int(sizes.argmin())
            weights = np.exp((sizes[best] - sizes) / sizes[best] * 50)
            others = np.delete(sizes, best)
            clear = not len(others) or others.min() >= sizes[best] * (1 + margin)
            return compressors.languages[best], float(1 / weights.sum()), bool(clear)

        def apply(texts):
            found = [classify(t) for t in texts.to_pylist()]
            langs, scores, accepted = zip(*found) if found else ((), (), ())
            return pa.StructArray.from_arrays(
                [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
                ["lang", "score", "accepted"])

        return apply

    column = F.col(text) if isinstance(text, str) else text
    return batch_function(start, "lang string, score double, accepted boolean")(column.cast("string"))


def detect_languages(documents: DataFrame, samples: dict[str, bytes], margin: float = 0.005) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``accepted`` of every row of ``documents``.

    Repeated rows give repeated results, an empty table an empty one; other
    columns are ignored.
    """
    return (documents.select("doc_id", language_of("text", samples, margin).alias("found"))
            .select("doc_id", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted"))


def keep_known_languages(documents: DataFrame, samples: dict[str, bytes], margin: float = 0.005) -> DataFrame:
    """Rows of ``documents`` whose language is clear, with their columns unchanged."""
    return documents.where(language_of("text", samples, margin)["accepted"])
