"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad.  What speaks for either are simple measures of the
line and of the lines beside it; how likely neighbours are to agree is learnt
as well.  A document's score is the mean of its lines' probabilities of being
good, weighted by their lengths.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = b"0123456789"
MARKS = b".,;:'\"-()?"
SYMBOLS = b"!#*$%&|<>=+~^_/\\{}[]@"
MEASURES = 11


def line_measures(line: bytes) -> tuple[float, ...]:
    """Size, make-up of characters and repetition of one line."""
    words, size = line.split(), max(1, len(line))
    count = max(1, len(words))

    def share(characters: bytes) -> float:
        return (len(line) - len(line.translate(None, characters))) / size

    return (1.0, math.log1p(len(words)), math.log1p(len(line)), min(40.0, size / count),
            share(UPPER), share(DIGITS), share(MARKS), share(SYMBOLS), float(not words),
            len(set(words)) / count, sum(map(eq, words, words[1:])) / count)


@dataclass
class Lines:
    """Lines of several documents one after the other."""

    measures: np.ndarray
    weights: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes | None]) -> Lines:
        split = [(text or b"").split(b"\n") for text in texts]
        lines = [line for document in split for line in document]
        return cls(np.array([line_measures(line) for line in lines]).reshape(-1, MEASURES),
                   np.array([max(1, len(line)) for line in lines], float),
                   np.array([len(document) for document in split], np.int64))

    def features(self) -> np.ndarray:
        """Measures of each line, the line before and the line after (zero where there is none)."""
        first = np.zeros(len(self.measures), bool)
        first[(np.cumsum(self.counts) - self.counts)] = True
        last = np.roll(first, -1)
        before, after = np.roll(self.measures, 1, axis=0), np.roll(self.measures, -1, axis=0)
        before[first], after[last] = 0, 0
        return np.hstack([self.measures, before, after])


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    return np.logaddexp(np.take(values, 0, axis), np.take(values, 1, axis))


def forward_backward(scores: np.ndarray, counts: np.ndarray,
                     transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each line being good, and the expected number of each pair of neighbours.

    ``scores`` has a column for bad and one for good.  Documents are worked on
    side by side, line by line, longest first, so those that have ended drop
    off the end.
    """
    order = np.argsort(-counts, kind="stable")
    starts, lengths = (np.cumsum(counts) - counts)[order], counts[order]
    active = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), side="right")
    forward, backward = scores.copy(), np.zeros_like(scores)
    for t in range(1, lengths[0]):
        here = starts[:active[t]] + t
        forward[here] += _log_sum(forward[here - 1][:, :, None] + transition, 1)
    for t in range(lengths[0] - 1, 0, -1):
        here = starts[:active[t]] + t
        backward[here - 1] = _log_sum(transition + (scores[here] + backward[here])[:, None, :], 2)
    total = _log_sum(forward + backward, 1)
    good = np.exp(forward[:, 1] + backward[:, 1] - total)
    follows = np.ones(len(scores), bool)
    follows[starts] = False
    at = np.flatnonzero(follows)
    pairs = np.exp(forward[at - 1][:, :, None] + transition
                   + (scores[at] + backward[at])[:, None, :] - total[at][:, None, None])
    return good, pairs.sum(axis=0)


@dataclass
class LineModel:
    """Weights of the features of good lines, and of pairs of neighbours."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    transition: np.ndarray

    def line_scores(self, features: np.ndarray) -> np.ndarray:
        good = ((features - self.centre) / self.scale) @ self.weights[1:] + self.weights[0]
        return np.stack([np.zeros(len(good)), good], axis=1)

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        """Quality of each text, from 0 to 1."""
        if not texts:
            return np.empty(0)
        lines = Lines.of(texts)
        good, _ = forward_backward(self.line_scores(lines.features()), lines.counts, self.transition)
        starts = np.cumsum(lines.counts) - lines.counts
        mean = np.add.reduceat(good * lines.weights, starts) / np.add.reduceat(lines.weights, starts)
        return np.clip(mean, 0, 1)


def fit(lines: Lines, labels: np.ndarray, rounds: int = 300, rate: float = 0.05,
        penalty: float = 1e-3) -> LineModel:
    """Maximise the likelihood of the lines' labels, those of their documents, by Adam steps."""
    features = lines.features()
    centre, scale = features.mean(axis=0), features.std(axis=0) + 1e-6
    scaled = np.hstack([np.ones((len(features), 1)), (features - centre) / scale])
    truth = np.repeat(labels, lines.counts).astype(np.int64)
    starts = np.cumsum(lines.counts) - lines.counts
    follows = np.ones(len(truth), bool)
    follows[starts] = False
    seen = np.zeros((2, 2))
    at = np.flatnonzero(follows)
    np.add.at(seen, (truth[at - 1], truth[at]), 1)
    each = np.repeat(1 / lines.counts, lines.counts)[:, None]

    values = np.zeros(scaled.shape[1] + 4)
    slope, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, rounds + 1):
        weights, transition = values[:-4], values[-4:].reshape(2, 2)
        scores = np.stack([np.zeros(len(scaled)), scaled @ weights], axis=1)
        good, pairs = forward_backward(scores, lines.counts, transition)
        gradient = np.concatenate([
            (scaled * each).T @ (truth - good) / len(labels),
            (seen - pairs).ravel() / max(1, len(truth))]) - penalty * values
        slope = 0.9 * slope + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        values = values + rate * (slope / (1 - 0.9**step)) / (
            np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return LineModel(centre, scale, values[:-4], values[-4:].reshape(2, 2))


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learnt from: a third, chosen by the CRC-32 of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, max_documents: int = 4000) -> LineModel:
    """Fit the field on at most ``max_documents`` labelled documents that are not held out.

    The sample is the labelled documents with the smallest hashes of their
    ids.  Labels other than 0 and 1 are left out.  If only one label (or none)
    is left, every line gets the same score: that label, or 0.5.
    """
    chosen = (labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .join(docs.select("doc_id"), "doc_id", "left_semi")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = Lines.of(batch.column("text").to_pylist())
            cuts = np.cumsum(lines.counts)[:-1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality"),
                 pa.array([m.astype(np.float32).tobytes() for m in np.split(lines.measures, cuts)]
                          [:batch.num_rows], pa.binary()),
                 pa.array([w.astype(np.float32).tobytes() for w in np.split(lines.weights, cuts)]
                          [:batch.num_rows], pa.binary())],
                ["doc_id", "quality", "measures", "weights"])

    rows = (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
            .join(F.broadcast(chosen), "doc_id")
            .select("doc_id", F.col("quality").cast("int").alias("quality"), "text")
            .mapInArrow(measure, "doc_id long, quality int, measures binary, weights binary")
            .orderBy("doc_id").collect())
    quality = np.array([row.quality for row in rows], float)
    if not len(rows) or quality.min() == quality.max():
        sure = 0.0 if not len(rows) else 50.0 if quality[0] else -50.0
        weights = np.zeros(3 * MEASURES + 1)
        weights[0] = sure
        return LineModel(np.zeros(3 * MEASURES), np.ones(3 * MEASURES), weights, np.zeros((2, 2)))
    lengths = [np.frombuffer(row.weights, np.float32) for row in rows]
    measures = np.frombuffer(b"".join(row.measures for row in rows), np.float32)
    return fit(Lines(measures.reshape(-1, MEASURES).astype(float),
                     np.concatenate(lengths).astype(float),
                     np.array([len(x) for x in lengths], np.int64)), quality)


def quality_score(text: Column, model: LineModel) -> Column:
    """Score of each whole text, 0 to 1; a NULL text counts as one empty line."""

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts.to_pylist()), pa.float64())

    return score(text.cast("binary"))
