"""Toxicity scores by a linear classifier on character n-grams.

The features of a text are the n-grams of its words, each counted once.  They
are scaled by their naive Bayes log-count ratio - how much more often toxic
texts have them than others - and weighted by logistic regression.  Endings and
new compounds of a known insult share its n-grams, so they count as well.

The classifier is fitted on a bounded sample of the labelled texts; every text
is then scored in full, wherever it lies.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomlens.llm.common import map_rows, written

#: Labelled texts that the classifier is fitted on, at most, and characters in all.
SAMPLE_ROWS, SAMPLE_CHARACTERS = 4_000, 30_000_000

#: Lengths of n-grams; the space before and after a word counts.
LENGTHS = (4, 5, 6)

#: An n-gram is used if so many toxic texts of the sample have it, and its
#: log-count ratio is this high.
LEAST_TEXTS, LEAST_RATIO = 3, 1.5

#: Words whose n-grams a worker keeps.
KEPT_WORDS = 200_000


def word_grams(word: str) -> set[str]:
    """The n-grams of one word."""
    spaced = f" {word} "
    return {spaced[i : i + n] for n in LENGTHS for i in range(len(spaced) - n + 1)}


@dataclass
class ToxicityModel:
    """Weights of n-grams, already scaled by their log-count ratios."""

    weights: dict[str, float]
    bias: float
    _known: dict[str, tuple[str, ...]] = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return {"weights": self.weights, "bias": self.bias, "_known": {}}

    def features(self, text: str | None) -> set[str]:
        """The n-grams of ``text`` that have a weight."""
        found: set[str] = set()
        for word in set((text or "").lower().split()):
            grams = self._known.get(word)
            if grams is None:
                if len(self._known) >= KEPT_WORDS:
                    self._known.clear()
                grams = tuple(word_grams(word) & self.weights.keys())
                self._known[word] = grams
            found.update(grams)
        return found

    def score(self, text: str | None) -> float:
        """How likely ``text`` is toxic, from 0 to 1."""
        total = self.bias + sum(self.weights[gram] for gram in sorted(self.features(text)))
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def fit(texts: list[str | None], toxic: list[int]) -> ToxicityModel:
    """Fit the classifier; without texts of both kinds every score is the share of toxic ones."""
    labels = np.array(toxic, dtype=float)
    positives, total = labels.sum(), len(labels)
    prior = float(np.log((positives + 1) / (total - positives + 1)))
    if not 0 < positives < total:
        return ToxicityModel({}, prior)
    counts = (Counter(), Counter())
    for text, label in zip(texts, toxic, strict=True):
        grams: set[str] = set()
        for word in set((text or "").lower().split()):
            grams |= word_grams(word)
        counts[int(label)].update(grams)
        if len(counts[0]) > 4_000_000:
            # Bounded memory: an n-gram this rare would hardly reach LEAST_TEXTS.
            for part in counts:
                for gram in [g for g, n in part.items() if n == 1]:
                    del part[gram]
    ratios = {}
    for gram in counts[1]:
        yes, no = counts[1][gram], counts[0][gram]
        ratio = float(np.log((yes + 1) / (positives + 2)) - np.log((no + 1) / (total - positives + 2)))
        if yes >= LEAST_TEXTS and ratio >= LEAST_RATIO:
            ratios[gram] = ratio
    selected = ToxicityModel(ratios, 0.0)
    number = {gram: i for i, gram in enumerate(ratios)}
    rows = [[number[gram] for gram in selected.features(text)] for text in texts]
    row = np.repeat(np.arange(len(rows)), [len(x) for x in rows])
    column = np.array([i for x in rows for i in x], dtype=np.int64)
    scale = np.array([*ratios.values()])
    weights, bias = _logistic_regression(row, column, scale, labels)
    return ToxicityModel(dict(zip(ratios, (weights * scale).tolist(), strict=True)), bias)


def _logistic_regression(
    row: np.ndarray, column: np.ndarray, scale: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Weights and bias, by gradient steps with momentum on texts of equal class weight."""
    value = scale[column]
    share = labels.mean()
    each = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)) / len(labels)
    weights, bias = np.zeros(len(scale)), 0.0
    speed, bias_speed = np.zeros(len(scale)), 0.0
    # Texts with many features have steep gradients, which the step size allows for.
    size = np.bincount(row, value**2, minlength=len(labels))
    step = 4 / (1 + np.average(size, weights=each))
    for _ in range(400):
        total = np.bincount(row, weights[column] * value, minlength=len(labels)) + bias
        error = (1 / (1 + np.exp(-np.clip(total, -500, 500))) - labels) * each
        gradient = np.bincount(column, error[row] * value, minlength=len(scale)) + 1e-4 * weights
        speed = 0.9 * speed - step * gradient
        bias_speed = 0.9 * bias_speed - step * error.sum()
        weights, bias = weights + speed, bias + bias_speed
    return weights, float(bias)


def fit_on_labels(docs: DataFrame, labels: DataFrame, learn: Column) -> ToxicityModel:
    """Fit on documents with a label in ``labels`` (``doc_id``, ``toxic``) where ``learn`` holds.

    The sample is the same for the same rows: those first by a hash of the id,
    without texts that exceed what is left of ``SAMPLE_CHARACTERS``.
    """
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic").distinct()
    place = F.xxhash64("doc_id").alias("place")
    # Ids are chosen first, so that only the texts of the sample leave their tasks.
    usable = docs.where(learn)
    chosen = usable.select("doc_id").join(known, "doc_id").select("doc_id", "toxic", place)
    sample = written(chosen.orderBy("place", "toxic").limit(SAMPLE_ROWS).distinct(), "toxicity_sample")
    # Sorting leaves the texts in several partitions, which arrive one by one.
    rows = usable.select("doc_id", "text").join(F.broadcast(sample), "doc_id").orderBy("place").toLocalIterator()
    texts, toxic, size = [], [], 0
    for row in rows:
        if size + len(row.text or "") > SAMPLE_CHARACTERS:
            continue
        size += len(row.text or "")
        texts.append(row.text)
        toxic.append(row.toxic)
    return fit(texts, toxic)


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs``; NULL counts as an empty text."""

    def rows(doc_ids: list, texts: list) -> Iterator[tuple]:
        return zip(doc_ids, map(model.score, texts), strict=True)

    columns = docs.select(F.col("doc_id").cast("long"), "text")
    return map_rows(columns, rows, "doc_id long, score double")


def with_score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity``, the score of its ``text``; all other columns stay."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score)

    return docs.withColumn("toxicity", score("text"))
