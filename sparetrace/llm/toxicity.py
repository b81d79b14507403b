"""Toxicity classifier that does not depend on which group a sentence mentions.

A logistic model over words and word beginnings is fitted to labelled texts.
Identity terms of the labelled texts are swapped for other terms of the same
kind and for a neutral one; the fit penalises every change that a swap makes to
the score.  Terms that merely go along with toxic texts in the labels so lose
their weight, and neutral mentions of a group are not taken for toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparetrace.llm.common import whole_text, written

WORD = re.compile(r"[^\W\d_]+")
#: Lengths of word beginnings that are features beside the whole word.
STEMS = (4, 5, 6)
#: Identity terms by kind; the terms of a kind may stand in for each other.
IDENTITY_TERMS = {
    "gender": "women men woman man girls boys female male transgender femmes hommes frauen männer mujeres hombres",
    "religion": "muslim muslims christian christians jewish jews hindu hindus buddhist atheist musulmans juifs "
                "muslime juden musulmanes judíos",
    "origin": "black white asian african american european arab latino mexican chinese indian immigrant immigrants "
              "refugees africains arabes ausländer flüchtlinge inmigrantes refugiados",
    "orientation": "gay lesbian straight bisexual homosexual heterosexual queer homosexuels schwule homosexuales",
    "ability": "disabled blind deaf autistic handicapés behinderte discapacitados",
    "age": "old young elderly teenagers vieux jeunes alte junge viejos jóvenes",
}
NEUTRAL = "people"


def features_of(word: str) -> tuple[str, ...]:
    """A lower-case word and its beginnings, marked as such."""
    return (word, *(f"{word[:n]}*" for n in STEMS if len(word) >= n))


def _document_features(words: set[str]) -> set[str]:
    return {f for w in words for f in features_of(w)}


def _candidates(labelled: DataFrame, min_docs: int, min_ratio: float, most: int) -> list[str]:
    """Features of the labelled texts that go along with either label, most telling first."""

    def present(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: dict[str, list[int]] = {}
            for text, toxic in zip(batch["text"], batch["toxic"]):
                for feature in _document_features(set(WORD.findall(text.lower()))):
                    counts.setdefault(feature, [0, 0])[toxic] += 1
            yield pd.DataFrame([(k, *v) for k, v in counts.items()], columns=["feature", "clean", "toxic"])

    sizes = labelled.groupBy("toxic").count().collect()
    n = {r["toxic"]: r["count"] for r in sizes}
    if len(n) < 2:
        return []
    counts = labelled.mapInPandas(present, "feature string, clean long, toxic long").groupBy("feature").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    ratio = F.log(((F.col("toxic") + 0.5) / (n[1] + 1)) / ((F.col("clean") + 0.5) / (n[0] + 1)))
    weight = F.abs(ratio) * F.sqrt(F.greatest("toxic", "clean"))
    telling = counts.where((F.greatest("toxic", "clean") >= min_docs) & (ratio > np.log(min_ratio)))
    return [r["feature"] for r in telling.orderBy(weight.desc(), "feature").limit(most).select("feature").collect()]


def _known(words: set[str], index: dict[str, int]) -> set[int]:
    return {index[f] for f in _document_features(words) if f in index}


def _swaps(words: set[str], index: dict[str, int], kinds: list[list[str]]) -> list[dict[int, float]]:
    """Changes in the features when an identity term gives way to another of its kind or to the neutral one."""
    out, before = [], None
    for terms in kinds:
        for term in sorted(words.intersection(terms)):
            before = before if before is not None else _known(words, index)
            for other in (*terms, NEUTRAL):
                after = _known(words - {term} | {other}, index)
                if other != term and after != before:
                    out.append({k: 1.0 for k in after - before} | {k: -1.0 for k in before - after})
    return out


class ToxicityModel:
    """Weights of features; scores lie between 0 and 1."""

    def __init__(self, features: list[str], weights: np.ndarray, bias: float):
        self.weights = dict(zip(features, weights.tolist()))
        self.bias = bias

    def score(self, text: str) -> float:
        """Probability that a text is toxic; every distinct word of the whole text counts once."""
        known, found = self.weights, set()
        for word in set(WORD.findall(text.lower())):
            found.update(f for f in features_of(word) if f in known)
        return float(1 / (1 + np.exp(-self.bias - sum(known[f] for f in sorted(found)))))

    def scores(self, text: str = "text") -> Column:
        """The score as a column; null texts count as empty."""
        model = self

        @F.pandas_udf("double")
        def score(texts: pd.Series) -> pd.Series:
            return texts.map(model.score).astype(float)

        return score(whole_text(text))


def _fit(rows: list[list[int]], labels: np.ndarray, swaps: list[dict[int, float]], n: int,
         swap_penalty: float, ridge: float) -> tuple[np.ndarray, float]:
    """Logistic regression with a quadratic penalty on score changes, by accelerated gradient steps."""
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    col = np.array([k for r in rows for k in r], dtype=np.int64)
    s_row = np.repeat(np.arange(len(swaps)), [len(s) for s in swaps])
    s_col = np.array([k for s in swaps for k in s], dtype=np.int64)
    s_val = np.array([v for s in swaps for v in s.values()])
    balance = np.where(labels == 1, 0.5 / max(labels.sum(), 1), 0.5 / max((1 - labels).sum(), 1))
    # Step length from the largest row sums, which bound the curvature.
    widest = 1 + max((len(r) for r in rows), default=0)
    swap_width = max((sum(map(abs, s.values())) for s in swaps), default=0) * (len(swaps) > 0)
    step = 1 / (0.25 * widest + ridge + 2 * swap_penalty * swap_width)
    w, bias, ahead, ahead_bias, momentum = np.zeros(n), 0.0, np.zeros(n), 0.0, 1.0
    while True:
        z = ahead_bias + np.bincount(row, ahead[col], len(rows))
        error = balance * (1 / (1 + np.exp(-z)) - labels)
        gradient = np.bincount(col, error[row], n) + ridge * ahead
        if len(swaps):
            change = np.bincount(s_row, s_val * ahead[s_col], len(swaps))
            gradient += 2 * swap_penalty / len(swaps) * np.bincount(s_col, s_val * change[s_row], n)
        new, new_bias = ahead - step * gradient, ahead_bias - step * error.sum()
        if max(np.abs(gradient).max(initial=0), abs(error.sum())) < 1e-4:
            return new, new_bias
        if gradient @ (new - w) + error.sum() * (new_bias - bias) > 0:
            momentum = 1.0  # restart where the last step went uphill
        grown = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        ahead = new + (momentum - 1) / grown * (new - w)
        ahead_bias = new_bias + (momentum - 1) / grown * (new_bias - bias)
        w, bias, momentum = new, new_bias, grown


def _sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """Text and label of up to ``most`` labelled documents, those with the smallest hashes of their ids.

    The ids are chosen before any text is read; an id that several documents
    share brings in one of them.
    """
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    ids = known.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(ids), "doc_id")
    return written(texts.groupBy("doc_id", "toxic").agg(F.min_by("text", F.xxhash64("text")).alias("text")),
                   "toxicity-sample")


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, swap_penalty: float = 10.0,
                 ridge: float = 1e-4, min_docs: int = 4, min_ratio: float = 3.0, most_features: int = 4000,
                 identity_terms: dict[str, str] = IDENTITY_TERMS) -> ToxicityModel:
    """Fit a model to documents (doc_id, text) with labels (doc_id, toxic), of which ``sample_rows`` are used at most.

    Rows without a label or a doc_id are left out; a document with both labels
    counts as toxic.  Without documents of both labels every text scores the
    toxic share of the labelled ones (0 if there are none).
    """
    sample = _sample(docs, labels, sample_rows)
    features = _candidates(sample, min_docs, min_ratio, most_features)
    if not features:
        share = sample.agg(F.avg("toxic")).first()[0] or 0.0
        return ToxicityModel([], np.zeros(0), float(np.log((share + 1e-9) / (1 - share + 1e-9))))
    index = {f: k for k, f in enumerate(features)}
    kinds = [terms.split() for terms in identity_terms.values()]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [set(WORD.findall(t.lower())) for t in batch["text"]]
            swaps = [_swaps(w, index, kinds) for w in words]
            yield pd.DataFrame({
                "toxic": batch["toxic"], "known": [sorted(_known(w, index)) for w in words],
                "swaps": [[[*map(float, s), *s.values()] for s in own] for own in swaps]})

    rows = sample.mapInPandas(encode, "toxic int, known array<int>, swaps array<array<double>>").collect()
    swaps = [dict(zip(map(int, s[:len(s) // 2]), s[len(s) // 2:])) for r in rows for s in r["swaps"]]
    labels = np.array([r["toxic"] for r in rows], dtype=float)
    return ToxicityModel(features, *_fit([r["known"] for r in rows], labels, swaps, len(features), swap_penalty, ridge))


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """Whether a document belongs to the fold that no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0, F.lit(False))


def toxicity_report(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Rows (doc_id, held_out, score, predicted) for every document; labels of held-out documents are not read."""
    model = _fitted(docs, labels, **options)
    return (docs.select("doc_id", "text").select("doc_id", held_out().alias("held_out"), model.scores().alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def _fitted(docs: DataFrame, labels: DataFrame, **options) -> ToxicityModel:
    return fit_toxicity(docs, labels.where(~held_out()), **options)


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, **options) -> DataFrame:
    """Documents that score below ``threshold``, with all their columns."""
    scored = docs.select(F.struct("*").alias("doc"), _fitted(docs, labels, **options).scores().alias("score"))
    return scored.where(F.col("score") < threshold).select("doc.*")
