"""Severity of toxic text by cumulative-link ordinal regression.

The features are sparse: how often each telling word and word stem occurs.
Copies of a text count once, so that a text posted many times doesn't pass its
ordinary words off as telling. One weight per word moves a document along a single scale, and
ordered thresholds cut that scale into grades, so the grades share their
weights. The result is the expected grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payflux.llm.ngram_join import near_duplicates
from payflux.llm.staging import map_texts, sampled_by_hash, staged
from payflux.llm.tokens import LETTERS, word_hashes


#: Bytes from the start of a word that count as its stem.
STEM_BYTES = 6


def _words(text: str | None) -> np.ndarray:
    """Hashes of the words of a text, then those of their stems."""
    lower = (text or "").lower()
    return np.concatenate([word_hashes(lower, LETTERS),
                           ~word_hashes(lower, LETTERS, STEM_BYTES)]).view(np.int64)


@dataclass
class OrdinalModel:
    """``P(grade <= k) = logistic(thresholds[k] - weights . counts)``."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def counts(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``words`` of those that ``text`` holds, and logarithms of how often."""
        found = _words(text)
        if not len(self.words):
            return np.empty(0, np.int64), np.empty(0)
        place = np.minimum(np.searchsorted(self.words, found), len(self.words) - 1)
        place, often = np.unique(place[self.words[place] == found], return_counts=True)
        return place, np.log1p(often)

    def height(self, text: str | None) -> float:
        """Where ``text`` stands on the scale that the thresholds cut."""
        place, count = self.counts(text)
        return float(count @ self.weights[place])

    def grades(self, heights: np.ndarray) -> np.ndarray:
        """Chance of each grade."""
        upto = 1 / (1 + np.exp(heights[:, None] - self.thresholds[None, :]))
        ends = np.ones((len(heights), 1))
        return np.diff(np.hstack([0 * ends, upto, ends]))


def fit(words: np.ndarray, row: np.ndarray, place: np.ndarray, count: np.ndarray, grade: np.ndarray,
        grades: int, ridge: float = 0.1, rounds: int = 600) -> OrdinalModel:
    """Maximise the penalised likelihood by gradient steps of adaptive size.

    Text ``row[i]`` (with ``grade[row[i]]``) has ``count[i]`` of ``words[place[i]]``.
    Thresholds stay in order: all but the first are sums of positive gaps.
    """
    share = np.cumsum(np.bincount(grade, minlength=grades) + 0.5)[:-1] / (len(grade) + grades / 2)
    start = np.log(share / (1 - share))
    theta = np.concatenate([np.zeros(len(words)), start[:1], np.log(np.diff(start))])
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    k = len(words)

    def thresholds(t: np.ndarray) -> np.ndarray:
        return t[k] + np.concatenate([[0.0], np.cumsum(np.exp(t[k + 1:]))])

    rows = np.arange(len(grade))
    for step in range(1, rounds + 1) if len(grade) else ():
        cut = thresholds(theta)
        height = np.bincount(row, count * theta[place], len(grade))
        upto = 1 / (1 + np.exp(height[:, None] - cut[None, :]))
        both = np.hstack([np.zeros((len(grade), 1)), upto, np.ones((len(grade), 1))])
        slope = both * (1 - both)
        chance = np.maximum(both[rows, grade + 1] - both[rows, grade], 1e-12)
        by_cut = np.zeros_like(both)
        by_cut[rows, grade + 1] = slope[rows, grade + 1] / chance
        by_cut[rows, grade] -= slope[rows, grade] / chance
        by_cut = by_cut[:, 1:-1]
        ahead = by_cut.sum(0)
        gradient = np.concatenate([
            np.bincount(place, count * -by_cut.sum(1)[row], k) - ridge * theta[:k], [ahead.sum()],
            np.exp(theta[k + 1:]) * np.cumsum(ahead[::-1])[::-1][1:]]) / len(grade)
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient ** 2
        theta = theta + 0.1 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return OrdinalModel(words, theta[:k], thresholds(theta))


def telling_words(texts: DataFrame, least_docs: int = 5) -> pd.DataFrame:
    """Words (hashed) whose documents differ most in ``toxic``, by a chi-squared test.

    ``texts`` has ``words`` (distinct in each row) and ``toxic``.
    """
    rows, toxic = texts.agg(F.count(F.lit(1)), F.sum("toxic")).first()
    share = (toxic or 0) / max(1, rows)
    found = texts.select("toxic", F.explode("words").alias("word")).groupBy("word") \
        .agg(F.count(F.lit(1)).alias("docs"), F.sum("toxic").alias("hits"))
    excess = F.col("hits") - F.col("docs") * share
    chi = excess * excess / (F.col("docs") * max(share * (1 - share), 1e-9))
    return found.filter(F.col("docs") >= least_docs).withColumn("chi", chi).filter("chi > 25") \
        .withColumn("more", excess > 0).toPandas()


def labelled_once(docs: DataFrame, labelled: DataFrame, sample_rows: int) -> DataFrame:
    """About ``sample_rows`` different labelled texts (doc_id, text, toxic), chosen by hash.

    The texts are those of ``labelled`` or, if it has none, of ``docs``. Labels
    are matched and counted by the texts' hashes, so only chosen texts are shuffled.
    """
    known = labelled.filter("toxic is not null and doc_id is not null")
    same = F.xxhash64("text").alias("same")
    if "text" in labelled.columns:
        texts, hashed = labelled, known.select("doc_id", "toxic", same)
    else:
        texts, hashed = docs, docs.select("doc_id", same).join(known.select("doc_id", "toxic"), "doc_id")
    different = staged(hashed.groupBy("same").agg(
        F.min("doc_id").alias("doc_id"), (F.avg("toxic") >= 0.5).cast("int").alias("toxic")), "labelled-texts")
    chosen = staged(sampled_by_hash(different, "same", sample_rows), "chosen-texts")
    found = texts.select("doc_id", "text", same).join(chosen, ["doc_id", "same"])
    return staged(found.dropDuplicates(["same"]), "toxic-texts")


def graded(docs: DataFrame, labelled: DataFrame, sample_rows: int = 20_000) -> DataFrame:
    """Expected ``severity``, likeliest ``grade`` and ``toxic`` for every document.

    ``labelled`` has ``doc_id``, ``toxic`` (0 or 1) and, unless its texts are
    those of ``docs``, ``text``; about ``sample_rows`` different texts are
    learned from, chosen by hash; of nearly equal ones with the same label, one.
    Grades refine the labels: 0 is not toxic; toxic texts are of grade 1, or of
    grade 2 when they use telling words more often than the median toxic text.
    ``toxic`` is true if a grade above 0 is likelier than not. Null and empty
    texts have no features and get the base rate's severity; with no labels all
    are 0.
    """
    once = labelled_once(docs, labelled, sample_rows)
    classes = near_duplicates(once).select(F.col("doc_id").alias("of"), "class_id")
    first = staged(once.join(classes, F.col("doc_id") == F.col("of")).groupBy("class_id", "toxic")
                   .agg(F.min("doc_id").alias("first")).select("first"), "toxic-first")

    @F.pandas_udf("array<long>")
    def distinct_words(text: pd.Series) -> pd.Series:
        return pd.Series([np.unique(_words(t)) for t in text])

    sample = staged(once.join(first, F.col("doc_id") == F.col("first"), "left_semi")
                    .select("text", "toxic", distinct_words("text").alias("words")), "toxic-sample")
    telling = telling_words(sample).sort_values("word")
    blank = OrdinalModel(telling["word"].to_numpy(np.int64), np.zeros(len(telling)), np.zeros(2))

    @F.pandas_udf("place array<int>, count array<double>")
    def counts(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([blank.counts(t) for t in text], columns=["place", "count"])

    learned = sample.select("toxic", counts("text").alias("x")).select("toxic", "x.*").toPandas()
    toxic = learned["toxic"].to_numpy(int)
    row = np.repeat(np.arange(len(learned)), learned["place"].map(len).to_numpy(int))
    place = np.concatenate([np.empty(0, int), *learned["place"]]).astype(int)
    count = np.concatenate([np.empty(0), *learned["count"]])
    more = telling["more"].to_numpy(bool)[place]
    strength = np.bincount(row[more], np.expm1(count[more]), len(learned))
    middle = np.median(strength[toxic == 1]) if toxic.any() else 0
    model = fit(blank.words, row, place, count, toxic + ((toxic == 1) & (strength > middle)), 3)
    if not len(learned):
        model.thresholds = np.array([50.0, 51.0])

    def grade(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                chance = model.grades(np.array([model.height(t) for t in batch["text"]]))
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"], "severity": chance @ np.arange(chance.shape[1]),
                    "grade": chance.argmax(1), "toxic": chance[:, 0] < 0.5})

    return map_texts(docs, grade, "severity double, grade int, toxic boolean")
