"""Score text quality by the labels of the nearest documents in a latent space.

Texts become counts of their words and of all runs of three bytes, hashed, and of
how far back each word occurred before; a truncated singular value decomposition
of the labelled texts' weighted counts gives each text a short vector. Labelled
vectors are few and are sent to every worker.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.segments import annotated, portions

LABELLED = 4096
DIMENSIONS = 32
NEIGHBOURS = 15
SHARPNESS = 8
BLOCK = 256
HASH_BITS = 14
HASHED = 1 << HASH_BITS
GAPS = 16
TERMS = HASHED + GAPS + 1
_ODD, _OTHER = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def term_counts(text: str | None) -> np.ndarray:
    """How often each hashed word and run of three bytes occurs; then, how many
    words last occurred 1, 2 to 3, 4 to 7 ... words before, and how many are new.

    The latter tell texts that repeat themselves, whatever their words. An empty
    text is three line breaks."""
    data = np.frombuffer(b"\n" + (text or "").encode("utf-8", "surrogatepass") + b"\n\n", np.uint8)
    wide, blank = data.astype(np.uint64), data <= 32
    hashes = (wide[:-2] << np.uint64(16) | wide[1:-1] << np.uint64(8) | wide[2:]) * _ODD
    repeats = np.zeros(GAPS + 1, np.int64)
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    if len(starts):
        place = np.arange(len(data)) - np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, len(data)]))
        mixed = (place.astype(np.uint64) << np.uint64(8) | wide) * _ODD
        mixed = (mixed ^ mixed >> np.uint64(32)) * _OTHER
        mixed ^= mixed >> np.uint64(29)
        mixed[blank] = 0
        words = np.add.reduceat(mixed, starts)
        order = np.argsort(words, kind="stable")
        gaps = np.diff(order)[words[order[1:]] == words[order[:-1]]]
        repeats[:GAPS] = np.bincount(np.minimum(np.frexp(gaps)[1] - 1, GAPS - 1), minlength=GAPS)
        repeats[GAPS] = len(words) - len(gaps)
        hashes = np.concatenate([hashes, words * _ODD])
    found = np.bincount((hashes >> np.uint64(64 - HASH_BITS)).astype(np.int64), minlength=HASHED)
    return np.concatenate([found, repeats]).astype(np.float32)


def packed(counts: np.ndarray) -> bytes:
    """The terms that occur, then how often each does."""
    at = np.flatnonzero(counts)
    return np.concatenate([at, counts[at]]).astype("<u4").tobytes()


def unpacked(rows: list[bytes]) -> np.ndarray:
    out = np.zeros((len(rows), TERMS), np.float32)
    for counts, row in zip(out, rows):
        at, often = np.frombuffer(row, "<u4").reshape(2, -1)
        counts[at] = often
    return out


@dataclass
class QualityModel:
    weights: np.ndarray      # of the terms
    axes: np.ndarray         # terms x dimensions
    vectors: np.ndarray      # of labelled texts, at length 1
    labels: np.ndarray

    def place(self, counts: np.ndarray) -> np.ndarray:
        rows = _weighted(counts, self.weights) @ self.axes
        return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The share of label 1 among the nearest labelled texts, each weighted by
        a power of its cosine similarity."""
        out = []
        for a in range(0, len(texts), BLOCK):
            near = self.place(np.stack([term_counts(t) for t in texts[a:a + BLOCK]])) @ self.vectors.T
            k = min(NEIGHBOURS, near.shape[1])
            top = np.argpartition(near, -k, axis=1)[:, -k:]
            weight = np.maximum(np.take_along_axis(near, top, 1), 1e-3).astype(float) ** SHARPNESS
            out.append((weight * self.labels[top]).sum(1) / weight.sum(1))
        return np.clip(np.concatenate(out), 0, 1)


def _weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted roots of counts. What a text says and how it repeats itself both
    have length 1, so that long and short texts compare and neither part hides
    the other."""
    rows = np.sqrt(counts) * weights
    for part in (rows[:, :HASHED], rows[:, HASHED:]):
        part /= np.maximum(np.linalg.norm(part, axis=1, keepdims=True), 1e-9)
    return rows


def fit(texts: list[bytes], labels: np.ndarray) -> QualityModel:
    """Fit on packed counts, which are unpacked a block at a time."""
    def blocks() -> Iterator[np.ndarray]:
        return (unpacked(texts[a:a + BLOCK]) for a in range(0, len(texts), BLOCK))

    known = sum((counts > 0).sum(0) for counts in blocks())
    weights = (np.log((1 + len(texts)) / (1 + known)) + 0.3).astype(np.float32)
    k = min(DIMENSIONS, len(texts))
    sketch = np.random.default_rng(1).standard_normal((TERMS, k + 10)).astype(np.float32)
    for _ in range(4):  # subspace iteration towards the leading right singular vectors
        sketch, _ = np.linalg.qr(sum(rows.T @ (rows @ sketch) for rows in (_weighted(c, weights) for c in blocks())))
    _, _, turn = np.linalg.svd(np.concatenate([_weighted(c, weights) @ sketch for c in blocks()]), full_matrices=False)
    model = QualityModel(weights, (sketch @ turn[:k].T).astype(np.float32), np.zeros((0, k)), labels.astype(float))
    model.vectors = np.concatenate([model.place(c) for c in blocks()])
    return model


def train_quality(docs: DataFrame, labels: DataFrame, most: int = LABELLED) -> QualityModel:
    """Fit on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, quality 0
    or 1) knows.

    Uses at most ``most`` labels, those with the smallest hash of their document's
    id, so that only their texts leave the scan; rows without a label are left
    out. Of several texts with one id, one counts. Without any label, every text
    scores 0.5.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in portions(batch):
                yield pa.record_batch([part["doc_id"], pa.array([packed(term_counts(t)) for t in texts], pa.binary()), part["quality"].cast(pa.int64())], ["doc_id", "counts", "quality"])

    some = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    some = some.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most)
    found = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(some), "doc_id").select("doc_id", "text", "quality")
    found = found.mapInArrow(counted, "doc_id long, counts binary, quality long").groupBy("doc_id", "quality").agg(F.min("counts").alias("counts"))
    rows = sorted(found.select("counts", "quality").collect())
    if not rows:
        return QualityModel(np.ones(TERMS, np.float32), np.eye(TERMS, 1, dtype=np.float32), np.ones((1, 1)), np.array([0.5]))
    return fit([bytes(r[0]) for r in rows], np.array([r[1] for r in rows]))


def score_quality(docs: DataFrame, model: QualityModel, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, how likely label 1 is for the text, and ``predicted``,
    whether that is at least a half (1 or 0). Null texts are empty. ``keep`` names
    the columns to return besides (default: all)."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def scored(texts: list[str | None]) -> list[pa.Array]:
        score = sent.value.score(texts)
        return [pa.array(score), pa.array((score >= 0.5).astype(np.int32))]

    return annotated(docs, "score double, predicted int", scored, keep)
