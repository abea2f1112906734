"""Quality score of a text, voted by the most similar labelled texts."""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrow import batch_function, utf8
from .character_model import ngrams

NGRAMS = 4096
# One more feature tells how much of a text repeats the word before.
FEATURES = NGRAMS + 1


def features(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Features of a whole text: hashed character n-grams with damped counts, and stuttering.

    The share of words equal to the word before weighs as much as all n-grams
    together would if every word did so.
    """
    text = text or b""
    counts = np.zeros(NGRAMS, np.int64)
    for codes in ngrams(text):
        hashed = ((codes & 0x7FFF) * np.uint32(2654435761)) >> np.uint32(20)
        counts += np.bincount(hashed, minlength=NGRAMS)
    found = np.flatnonzero(counts)
    values = np.log1p(counts[found])
    words = text.split()
    stutter = sum(map(eq, words, words[1:])) / max(1, len(words) - 1)
    if stutter:
        found, values = np.append(found, NGRAMS), np.append(values, stutter * np.linalg.norm(values))
    return found.astype(np.int32), values.astype(np.float32)


@dataclass
class LabelledVectors:
    """Latent-semantic vectors of the labelled texts, and the way to compute more.

    ``projection`` maps weighted features to the latent space, ``vectors`` has
    one unit vector per labelled text and ``labels`` its 0 or 1.  Sizes depend
    on the number of labelled texts taken, not on the corpus.
    """

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int
    sharpness: float

    @classmethod
    def fit(cls, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rank: int = 32,
            neighbours: int = 15, sharpness: float = 8.0) -> LabelledVectors:
        table = np.zeros((len(rows), FEATURES), np.float32)
        for row, (found, values) in zip(table, rows):
            row[found] = values
        rarity = np.log((1 + len(rows)) / (1 + np.count_nonzero(table, axis=0))).astype(np.float32) + 1
        table *= rarity
        table /= np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)
        # Leading right singular vectors by subspace iteration from a fixed start.
        basis = np.random.default_rng(0).standard_normal((FEATURES, rank + 16)).astype(np.float32)
        for _ in range(6):
            basis, _ = np.linalg.qr(table.T @ (table @ basis))
        _, _, turn = np.linalg.svd(table @ basis, full_matrices=False)
        projection = np.ascontiguousarray(rarity[:, None] * (basis @ turn.T[:, :rank]))
        model = cls(projection, np.zeros((0, 0)), np.asarray(labels, np.float32), neighbours, sharpness)
        model.vectors = model.embed(rows)
        return model

    def embed(self, rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        out = np.zeros((len(rows), self.projection.shape[1]), np.float32)
        for vector, (found, values) in zip(out, rows):
            vector[:] = values @ self.projection[found]
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)

    def vote(self, rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Share of label 1 among the nearest labelled texts, weighted by cosine.

        One matrix product compares a block of texts with all labelled ones.
        """
        share = float(self.labels.mean()) if len(self.labels) else 0.5
        if not rows or not len(self.labels):
            return np.full(len(rows), share)
        cosines = self.embed(rows) @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weights = np.maximum(np.take_along_axis(cosines, near, axis=1), 0).astype(float) ** self.sharpness
        total = weights.sum(axis=1)
        votes = (weights * self.labels[near]).sum(axis=1)
        return np.where(total > 1e-9, votes / np.maximum(total, 1e-9), share)


def fit_votes(documents: DataFrame, labels: DataFrame, label: str = "quality", most: int = 4000) -> LabelledVectors:
    """Learn from at most ``most`` labelled documents, those with the smallest id hashes.

    ``labels`` has ``doc_id`` and the 0/1 column ``label``; rows lacking either
    are not used.  Features are computed where the texts are; only they reach
    Spark's driver.
    """
    chosen = (labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id IS NOT NULL AND label IS NOT NULL")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most).dropDuplicates(["doc_id"]))

    def run(batches):
        for batch in batches:
            rows = [features(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([r[0] for r in rows], pa.list_(pa.int32())),
                 pa.array([r[1] for r in rows], pa.list_(pa.float32())), batch.column(2)],
                ["doc_id", "found", "counts", "label"])

    found = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text"))
             .join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")
             .mapInArrow(run, "doc_id long, found array<int>, counts array<float>, label int")).toArrow()
    found = found.sort_by("doc_id")
    rows = [(np.asarray(f.values), np.asarray(c.values)) for f, c in zip(found["found"], found["counts"])]
    return LabelledVectors.fit(rows, np.array(found["label"].to_pylist(), float))


def score_quality(documents: DataFrame, model: LabelledVectors, block: int = 512) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for label 1) of every row of ``documents``.

    NULL and empty texts get the labelled texts' mean; repeated rows give
    repeated results; other columns are ignored; an empty table gives an empty
    result.
    """
    def start():
        def apply(texts):
            parts = [model.vote([features(t.as_py()) for t in texts[i:i + block]]) for i in range(0, len(texts), block)]
            return pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

        return apply

    return documents.select("doc_id", batch_function(start, "double")(utf8("text")).alias("score"))
