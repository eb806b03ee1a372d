"""Language identification with error-correcting output codes.

Every language gets a codeword of bits that differs from all others in many
places.  For each bit, a binary classifier over character trigrams predicts on
which side a text falls.  A text gets the language whose codeword costs the least
loss over all predicted margins, so a few wrong bits do no harm.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuer_registry.llm.features import labelled_sample, map_texts, trigram_counts

#: Labelled documents that the classifiers learn from, at most.
SAMPLE = 4000
#: Share of the confidence below which a text counts as ambiguous.
CLEAR = 0.6
_WIDTH = 4096

_CLASSES = np.zeros(256, dtype=np.uint8)
_CLASSES[0x80:] = np.arange(0x80, 0x100)
for _low in range(ord("a"), ord("z") + 1):
    _CLASSES[[_low, _low - 32]] = _low


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 for each language: all distinct splits for few languages, else the best of random codes."""
    if languages <= 2:
        return np.array([[1.0], [-1.0]])[:languages]
    if languages <= 6:
        splits = np.arange(1, 1 << (languages - 1))
        return np.where(splits[None, :] >> np.arange(languages)[:, None] & 1, 1.0, -1.0)
    random = np.random.default_rng(0)
    bits = int(np.ceil(10 * np.log2(languages)))
    tries = [random.choice([-1.0, 1.0], size=(languages, bits)) for _ in range(200)]
    return max(tries, key=lambda c: -(c @ c.T - 2 * bits * np.eye(languages)).max())


def _terms(texts: pa.Array) -> np.ndarray:
    found = np.sqrt(trigram_counts(texts, _CLASSES, _WIDTH))
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)


@dataclass
class LanguageModel:
    """Learned languages, their codewords, and one linear classifier for each bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray

    def predict(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and confidence of the language with the least loss."""
        margins = terms @ self.weights[:-1] + self.weights[-1]
        # The loss of a bit grows with how firmly the classifier contradicts it.
        loss = np.stack([np.logaddexp(0, -margins * code).sum(axis=1) for code in self.codes], axis=1)
        share = np.exp(-(loss - loss.min(axis=1, keepdims=True)))
        return loss.argmin(axis=1), share.max(axis=1) / share.sum(axis=1)


def fit_languages(docs: DataFrame, sample: int = SAMPLE, steps: int = 150) -> LanguageModel:
    """Learn from about ``sample`` rows of ``docs`` (``id``, ``text``, ``lang``) at most; rows with a null take no part."""
    known = docs.where("id is not null and text is not null and lang is not null")
    chosen = labelled_sample(known, "lang", sample)
    label = {r[0]: r[1] for r in chosen.select("id", "lang").collect()}
    rows = sorted((r[0], r[1]) for r in map_texts(
        chosen, lambda t: [pa.array([x.tobytes() for x in _terms(t).astype(np.float16)], pa.binary())], "id long, terms binary").toLocalIterator())
    languages = sorted(set(label.values()))
    codes = codewords(len(languages))
    terms = np.array([np.frombuffer(x, np.float16) for _, x in rows], np.float32).reshape(len(rows), _WIDTH)
    terms = np.hstack([terms, np.ones((len(terms), 1), np.float32)])
    weights = np.zeros((_WIDTH + 1, codes.shape[1] if languages else 0), np.float32)
    if languages:
        target = codes[[languages.index(label[i]) for i, _ in rows]].astype(np.float32)
        ahead = weights
        for step in range(steps):
            pull = target / (1 + np.exp(np.clip(target * (terms @ ahead), -30, 30)))
            new = ahead + 4 * (terms.T @ pull / len(terms) - 1e-5 * ahead)
            ahead, weights = new + step / (step + 3) * (new - weights), new
    return LanguageModel(languages, codes, weights)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``id``, ``lang``, ``score`` (0 to 1) and ``ambiguous`` for every whole text of ``docs`` (``id``, ``text``).

    A null text and one without a letter are ``und`` with score 0, and so is every text
    if the model has learned no language.
    """
    if not model.languages:
        return docs.select("id", F.lit("und").alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))

    def run(texts: pa.Array) -> list[pa.Array]:
        best, score = model.predict(_terms(texts))
        known = pc.is_valid(texts).to_numpy(zero_copy_only=False)
        return [pa.array([model.languages[i] if k else "und" for i, k in zip(best, known)], pa.string()),
                pa.array(np.where(known, score, 0.0))]

    # A text without letters is recognised before it reaches the classifiers.
    lettered = docs.select("id", F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text"))
    found = map_texts(lettered, run, "id long, lang string, score double")
    return found.withColumn("ambiguous", F.col("score") < CLEAR)
