"""Language identification by the nearest of several centroids per language.

A text is a vector of hashed character n-grams (one to three characters),
weighted by TF-IDF and scaled to length one. The texts known to be in a
language are clustered, and a new text gets the language of the centroid with
the highest cosine similarity. One that is farther from it than nearly all
texts of that language is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payflux.llm.staging import map_texts, sampled_by_hash

SIZE = 2048
BLOCK = 1 << 20
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")


def ngram_counts(text: str) -> np.ndarray:
    """Counts of the hashed n-grams of the lower-cased text, worked off in blocks."""
    total = np.zeros(SIZE)
    for at in range(0, len(text), BLOCK):
        part = text[at:at + BLOCK + 2].lower().encode("utf-32-le", "surrogatepass")
        one = np.frombuffer(part, np.uint32)
        one = np.where((one < 65) | ((one > 90) & (one < 97)) | ((one > 122) & (one < 128)), 32, one) \
            .astype(np.uint32)
        two = one[:-1] * np.uint32(0x9E3779B1) + one[1:]
        three = two[:-1] * np.uint32(0x9E3779B1) + one[2:]
        for grams in (one, two, three):
            place = (grams * np.uint32(0x85EBCA77)) >> np.uint32(32 - 11)
            total += np.bincount(place[:BLOCK], minlength=SIZE)
    return total


@dataclass
class Centroids:
    """Unit centroids with their languages, and the least similarity each accepts."""

    idf: np.ndarray
    vectors: np.ndarray
    languages: list[str]
    accepts: np.ndarray

    def vector(self, counts: np.ndarray) -> np.ndarray:
        """Unit TF-IDF vectors of rows of counts."""
        v = np.log1p(counts) * self.idf
        return v / np.maximum(np.linalg.norm(v, axis=-1, keepdims=True), 1e-12)

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each row's nearest centroid, and the cosine similarity."""
        similarity = self.vector(counts) @ self.vectors.T
        best = similarity.argmax(1)
        return best, np.clip(similarity[np.arange(len(best)), best], 0, 1)


def _clusters(v: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Unit centroids of at most ``k`` clusters, started from texts far from each other."""
    centres = v[:1]
    while len(centres) < min(k, len(v)):
        centres = np.vstack([centres, v[(v @ centres.T).max(1).argmin()]])
    for _ in range(rounds):
        own = (v @ centres.T).argmax(1)
        sums = np.stack([v[own == i].sum(0) for i in np.unique(own)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres


def fit(counts: np.ndarray, languages: np.ndarray, clusters: int = 4,
        rejected: float = 0.005) -> Centroids:
    """Centroids from labelled rows of n-gram counts.

    Each language accepts the similarity that all but a share ``rejected`` of
    its own texts reach.
    """
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 1
    model = Centroids(idf, np.zeros((0, SIZE)), [], np.zeros(0))
    vectors, names, accepts = [], [], []
    v = model.vector(counts)
    for language in sorted(set(languages)):
        own = v[languages == language]
        centres = _clusters(own, clusters)
        vectors.append(centres)
        names += [language] * len(centres)
        accepts += [np.quantile((own @ centres.T).max(1), rejected)] * len(centres)
    return Centroids(idf, np.vstack(vectors), names, np.array(accepts)) if names else model


def identified(docs: DataFrame, labelled: DataFrame, per_language: int = 1000) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected`` of every document.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``; about ``per_language``
    texts of each are learned from, chosen by hash. Rows without text or
    language are left out. Texts that are null or have no letter, and all
    texts if nothing could be learned, are ``und`` with score 0.
    """
    known = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")) \
        .select("doc_id", "lang", "text")

    @F.pandas_udf("binary")
    def counted(text: pd.Series) -> pd.Series:
        return pd.Series([ngram_counts(t).astype(np.float32).tobytes() for t in text])

    learned = sampled_by_hash(known, "doc_id", per_language, ["lang"]) \
        .select("lang", counted("text").alias("counts")).toPandas()
    counts = np.frombuffer(b"".join(learned["counts"]), np.float32).reshape(-1, SIZE)
    model = fit(counts, learned["lang"].to_numpy(str))

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = batch.iloc[at:at + 256]
                out = pd.DataFrame({"doc_id": rows["doc_id"], "lang_pred": UNKNOWN, "score": 0.0,
                                    "rejected": True})
                texts = [t if t and model.languages and _LETTER.search(t) else None
                         for t in rows["text"]]
                has = np.flatnonzero([t is not None for t in texts])
                if len(has):
                    best, score = model.nearest(np.stack([ngram_counts(texts[i]) for i in has]))
                    out.iloc[has, 1] = [model.languages[i] for i in best]
                    out.iloc[has, 2] = score
                    out.iloc[has, 3] = score < model.accepts[best]
                yield out

    return map_texts(docs, predict, "lang_pred string, score double, rejected boolean")
