"""Document quality from a generalised additive model with pairwise terms.

Each feature is cut into bins. Boosting goes round the features, each time
fitting a shallow tree to the current residuals of one feature's bins and
adding a fraction of it to that feature's lookup table; then it does the same
for the pairs of features that explain most of what is left. A score is the
sum of the bins' entries, so it can be read off table by table.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payflux.llm.staging import map_texts, sampled_by_hash, staged

FEATURES = ("log_words", "word_length", "distinct_words", "top_word", "longest_word", "capitals",
            "symbols", "exclamations", "marks", "digits", "repeated_lines", "line_words", "entropy")

_CLASSES = {"capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "symbols": b"#*$%&|<>@=_{}[]\\^~+/",
            "exclamations": b"!", "marks": b".,;:?'\"-()", "digits": b"0123456789"}
_CODES = {name: np.frombuffer(chars, np.uint8) for name, chars in _CLASSES.items()}


def text_features(text: str | None) -> list[float]:
    """The values of ``FEATURES``; a null text counts as empty."""
    text = text or ""
    words = text.split()
    n = max(1, len(words))
    counts = np.bincount(np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8), minlength=256)
    chars = max(1, int(counts[33:].sum()))
    share = counts[counts > 0] / max(1, counts.sum())
    shares = {name: counts[codes].sum() / chars for name, codes in _CODES.items()}
    lines = [x for x in re.split(r"\s*\n\s*", text) if x]
    seen = Counter(words)
    values = {
        "log_words": np.log1p(len(words)), "word_length": sum(map(len, words)) / n,
        "distinct_words": len(seen) / n, "top_word": max(seen.values(), default=0) / n,
        "longest_word": np.log1p(max(map(len, seen), default=0)),
        "repeated_lines": 1 - len(set(lines)) / max(1, len(lines)),
        "line_words": np.log1p(len(words) / max(1, len(lines))),
        "entropy": float(-(share * np.log2(share)).sum()), **shares}
    return [float(values[name]) for name in FEATURES]


def _feature_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"doc_id": batch["doc_id"],
                            "features": [text_features(t) for t in batch["text"]]})


def _best_split(gradient: np.ndarray, hessian: np.ndarray, least: float) -> tuple[float, int]:
    """Gain and place of the best cut of a run of bins; place 0 if there is none."""
    g, h = np.cumsum(gradient), np.cumsum(hessian)
    left, right = h[:-1], h[-1] - h[:-1]
    fits = (left >= least) & (right >= least)
    if not fits.any():
        return 0.0, 0
    gain = g[:-1] ** 2 / (left + 1) + (g[-1] - g[:-1]) ** 2 / (right + 1) - g[-1] ** 2 / (h[-1] + 1)
    at = int(np.argmax(np.where(fits, gain, -np.inf)))
    return float(gain[at]), at + 1


def shallow_tree(gradient: np.ndarray, hessian: np.ndarray, leaves: int = 3,
                 least: float = 2.0) -> np.ndarray:
    """Newton steps per bin from a tree of at most ``leaves`` leaves."""
    parts = [(0, len(gradient))]
    while len(parts) < leaves:
        gains = [(_best_split(gradient[a:b], hessian[a:b], least), a, b) for a, b in parts]
        (gain, at), a, b = max(gains)
        if at == 0 or gain <= 1e-6:
            break
        parts.remove((a, b))
        parts += [(a, a + at), (a + at, b)]
    out = np.zeros(len(gradient))
    for a, b in parts:
        out[a:b] = gradient[a:b].sum() / (hessian[a:b].sum() + 1)
    return out


@dataclass
class AdditiveModel:
    """Lookup tables per feature and per pair of features, over shared bins."""

    cuts: list[np.ndarray]
    intercept: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, x[:, i], "right") for i, c in enumerate(self.cuts)], 1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of feature values."""
        b = self.bins(x)
        total = np.full(len(x), self.intercept)
        for i, table in enumerate(self.tables):
            total += table[b[:, i]]
        for (i, j), table in self.pairs.items():
            total += table[b[:, i], b[:, j]]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, bins: int = 32, rounds: int = 150, rate: float = 0.1,
        pairs: int = 6) -> AdditiveModel:
    """Boost the tables on rows ``x`` with labels ``y`` (0 or 1).

    Without rows every score is one half; with one label only, near it.
    """
    quantiles = np.linspace(0, 1, bins + 1)[1:-1]
    cuts = [np.unique(np.quantile(c, quantiles)) if len(x) else np.empty(0) for c in x.T]
    mean = (y.sum() + 0.5) / (len(y) + 1)
    model = AdditiveModel(cuts, float(np.log(mean / (1 - mean))), [np.zeros(len(c) + 1) for c in cuts])
    if not len(x):
        return model
    b, total = model.bins(x), np.full(len(x), model.intercept)

    def steps(places: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return (np.bincount(places, y - p, size), np.bincount(places, p * (1 - p), size))

    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            step = rate * shallow_tree(*steps(b[:, i], len(table)))
            table += step
            total += step[b[:, i]]

    def pair_step(i: int, j: int) -> tuple[float, np.ndarray]:
        """Gain and table of one cut in ``i`` with a cut in ``j`` on either side."""
        shape = len(model.tables[i]), len(model.tables[j])
        g, h = (s.reshape(shape) for s in steps(b[:, i] * shape[1] + b[:, j], shape[0] * shape[1]))
        _, at = _best_split(g.sum(1), h.sum(1), 2.0)
        out, gain = np.zeros(shape), 0.0
        for part in (slice(0, at), slice(at, None)):
            if part != slice(0, 0):
                out[part] = shallow_tree(g[part].sum(0), h[part].sum(0), 2)
                gain += (out[part] * g[part]).sum()
        return gain, out

    gains = [(pair_step(i, j)[0], i, j) for i in range(len(cuts)) for j in range(i + 1, len(cuts))]
    model.pairs = {(i, j): np.zeros((len(cuts[i]) + 1, len(cuts[j]) + 1))
                   for _, i, j in sorted(gains, reverse=True)[:pairs]}
    for _ in range(rounds // 3):
        for (i, j), table in model.pairs.items():
            step = rate * pair_step(i, j)[1]
            table += step
            total += step[b[:, i], b[:, j]]
    return model


def scored(docs: DataFrame, labelled: DataFrame, sample_rows: int = 50_000) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier label 1) of every document.

    ``labelled`` has ``doc_id`` and ``label``, unique per document; the model
    is fitted to about ``sample_rows`` of them, chosen by hash. Labels that are
    null or belong to no document are left out. Empty and null texts are
    scored like others. Repeated documents each get a row.
    """
    rows = staged(map_texts(docs, _feature_rows, "features array<double>"), "features")
    marked = labelled.filter(F.col("label").isNotNull()) \
        .select(F.col("doc_id").alias("of"), F.col("label").cast("int").alias("label"))
    sample = sampled_by_hash(marked, "of", sample_rows)
    learned = rows.join(sample, F.col("doc_id") == F.col("of")).select("features", "label").toPandas()
    x = np.array(learned["features"].tolist(), float).reshape(-1, len(FEATURES))
    model = fit(x, learned["label"].to_numpy(float))

    @F.pandas_udf("double")
    def score(features: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array(features.tolist(), float).reshape(-1, len(FEATURES))))

    return rows.select("doc_id", score("features").alias("score"))
