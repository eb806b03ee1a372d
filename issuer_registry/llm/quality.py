"""Quality scores by a vote of the most similar labelled documents.

Documents are compared by their latent-semantic vectors: counts of character
shapes and of repeated words, weighted by rarity and projected on the leading
directions of a labelled sample.  The sample's vectors go to every task, which
computes the exact cosines of its documents with all of them in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuer_registry.llm.features import labelled_sample, map_texts, trigram_counts
from issuer_registry.llm.words import SPACED, find_words, slices

#: Labelled documents that vote, at most; their vectors take under 2 MB.
SAMPLE = 5000
DIRECTIONS = 64
NEIGHBOURS = 25
_SHAPES = 1016

_CLASSES = np.arange(256, dtype=np.uint8)
_CLASSES[ord("a"):ord("z") + 1] = ord("a")
_CLASSES[ord("A"):ord("Z") + 1] = ord("A")
_CLASSES[ord("0"):ord("9") + 1] = ord("0")
_CLASSES[0x80:] = ord("a")


def _terms(texts: pa.Array) -> np.ndarray:
    """Damped counts of character shapes, and of words that repeat one of the two before them."""
    shapes = trigram_counts(texts, _CLASSES, _SHAPES)
    found = find_words(texts, SPACED, lower=True)
    rows = found.rows()
    again = np.zeros((len(texts), 8), dtype=np.float32)
    for gap in (1, 2):
        same = (found.hashes[gap:] == found.hashes[:-gap]) & (rows[gap:] == rows[:-gap])
        again[:, gap] = np.bincount(rows[gap:][same], minlength=len(texts))
    # Shares, not counts: a long text looks like a short one of the same kind.
    shapes /= np.maximum(shapes.sum(axis=1, keepdims=True), 1)
    again /= np.maximum(np.diff(found.first), 1)[:, None]
    return np.sqrt(np.hstack([shapes, again]))


@dataclass
class QualityModel:
    """Rarity weights, directions, the vectors and labels of the voting documents, and the share of good ones among all labelled."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    share: float = 0.5

    def project(self, terms: np.ndarray) -> np.ndarray:
        found = (terms * self.weights) @ self.directions
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)

    def score(self, terms: np.ndarray) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(terms), 0.5)
        out = np.empty(len(terms))
        k = min(NEIGHBOURS, len(self.labels))
        for low in range(0, len(terms), 512):
            cosine = self.project(terms[low:low + 512]) @ self.vectors.T
            near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(cosine, near, axis=1), 1e-6).astype(np.float64) ** 8
            out[low:low + 512] = (weight * self.labels[near]).sum(axis=1) / weight.sum(axis=1)
        # A text without any feature is near to nothing, so nothing but the labels' share speaks for it.
        return np.where(terms.any(axis=1), out.clip(0, 1), self.share)


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Learn from at most about ``sample`` labelled documents.

    ``docs`` has ``id`` and ``text``, ``labels`` has ``id`` and ``label`` (0 or 1); rows
    with a null take no part.  Without any label, every score is 0.5.
    """
    labels = labels.where("id is not null and label in (0, 1)")
    chosen = labelled_sample(labels, "label", sample)
    texts = docs.join(F.broadcast(chosen), "id").select("id", F.struct("label").alias("l"), "text")
    label = {r[0]: r[1] for r in chosen.select("id", "label").collect()}
    rows = sorted((r[0], r[1]) for r in map_texts(
        texts, lambda t: [pa.array([x.tobytes() for x in _terms(t)], pa.binary())], "id long, terms binary").toLocalIterator())
    terms = np.array([np.frombuffer(x, np.float32) for _, x in rows], np.float32).reshape(len(rows), _SHAPES + 8)
    weights = np.log((1 + len(rows)) / (1 + (terms > 0).sum(axis=0))).astype(np.float32) + 1
    _, directions = np.linalg.eigh((terms * weights).T @ (terms * weights))
    model = QualityModel(weights, directions[:, ::-1][:, :DIRECTIONS].astype(np.float32), np.empty(0), np.array([label[i] for i, _ in rows], float))
    model.vectors = model.project(terms)
    model.share = labels.agg(F.avg("label")).first()[0] or 0.0 if len(rows) else 0.5
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``id`` and ``score`` (0 to 1, higher is better) of every whole text of ``docs`` (``id``, ``text``).

    Null and empty texts, and others of fewer than three bytes, get the share of good ones among the
    labelled documents.
    """
    return map_texts(docs, lambda t: [pa.array(model.score(_terms(t)), pa.float64())], "id long, score double")


def filter_quality(docs: DataFrame, model: QualityModel, least: float, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose whole text scores at least ``least``, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_column):
                yield part.filter(pa.array(model.score(_terms(part[text_column])) >= least))

    return docs.mapInArrow(run, docs.schema)
