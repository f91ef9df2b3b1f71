"""Removing passages that repeat, found by their lines, sentences and clauses.

1. Every text is divided into lines, and these into sentences and clauses.
   Each such unit is normalised and hashed.
2. Digests are grouped over all documents. The first document (lowest
   ``doc_id``) keeps its unit; in later ones it is a repeat.
3. Where a stretch of repeats ends, the words around it are compared with those
   around the unit in the first document, so a passage goes from its first word
   to its last, also when it begins or ends within a sentence.
4. Stretches of ``min_words`` words or more are cut out. A short phrase that
   many documents share is left alone.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructType

from payflux.llm.staging import staged, with_group_values, with_row
from payflux.llm.tokens import run_hashes, word_hashes

WORD = re.compile(r"\S+")

#: Clauses shorter than this go on into the next one, unless the line ends.
UNIT_WORDS = 5
#: Longer ones, such as one word over and over, are cut up. So many words on
#: either side of a unit are compared, too.
LONGEST_UNIT = AROUND = 25

_NOT_BLANK = np.arange(256) != 0x20
_CLAUSE_END = np.isin(np.arange(256), list(b".,;:!?"))
_LONGS = ArrayType(LongType())
_UNITS = StructType().add("digests", _LONGS).add("sizes", ArrayType(IntegerType()))
_SURROUNDINGS = ArrayType(
    StructType().add("digest", LongType()).add("before", BinaryType()).add("after", BinaryType()))
_CUT = "text string, removed array<struct<start: int, stop: int>>"


class Units:
    """The units of a text: their ``start`` and ``stop`` (in words) and ``digest``.

    ``words`` are hashes of the lower-cased words. A clause ends with its
    punctuation mark. So that text without any is divided too, and alike
    wherever it stands, it also ends after every word of a fixed quarter.
    """

    def __init__(self, text: str | None) -> None:
        lines = [line.split() for line in (text or "").lower().split("\n")]
        coded = " ".join([w for line in lines for w in line]).encode("utf-8", "surrogatepass")
        self.words = word_hashes(coded, _NOT_BLANK)
        data = np.frombuffer(coded + b" ", np.uint8)
        clause = _CLAUSE_END[data[np.flatnonzero(data == 0x20) - 1]][:len(self.words)] | (self.words % 4 == 0)
        line = np.zeros(len(self.words), bool)
        line[np.cumsum([len(x) for x in lines if x], dtype=np.int64) - 1] = True
        at, stops = 0, []
        ends = np.flatnonzero(clause | line)
        for end, forced in zip((ends + 1).tolist(), line[ends].tolist()):
            while end - at > LONGEST_UNIT:
                at += LONGEST_UNIT
                stops.append(at)
            if forced or end - at >= UNIT_WORDS:
                stops.append(end)
                at = end
        self.stop = np.array(stops, np.int64)
        self.start = np.concatenate(([0], self.stop[:-1])) if stops else self.stop
        self.digest = run_hashes(self.words, self.start, self.stop).view(np.int64)

    def before(self, unit: int) -> np.ndarray:
        """Hashes of the words before a unit, nearest first."""
        at = self.start[unit]
        return self.words[max(0, at - AROUND):at][::-1].astype(np.uint32)

    def after(self, unit: int) -> np.ndarray:
        """Hashes of the words after a unit."""
        at = self.stop[unit]
        return self.words[at:at + AROUND].astype(np.uint32)


def stretches(digest: np.ndarray, earlier: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first, last, origin): stretches of units that are in ``earlier`` or came before.

    ``origin`` is each unit's first place among the units ``digest`` of the text.
    """
    _, first, which = np.unique(digest, return_index=True, return_inverse=True)
    origin = first[which]
    known = np.isin(digest, earlier) | (origin < np.arange(len(origin)))
    edges = np.flatnonzero(np.diff(np.concatenate(([False], known, [False])).astype(np.int8)))
    return edges[::2], edges[1::2] - 1, origin


def _agree(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two lists have in common from their start."""
    n = min(len(a), len(b))
    unlike = np.flatnonzero(a[:n] != b[:n])
    return int(unlike[0]) if len(unlike) else n


def removed_words(units: Units, earlier: np.ndarray, around: dict, min_words: int) -> list[tuple[int, int]]:
    """Stretches of ``min_words`` words or more that occur earlier, from word to word.

    ``earlier`` are digests that an earlier document has, ``around`` the words
    before and after some of them there.
    """
    first, last, origin = stretches(units.digest, earlier)
    spans: list[tuple[int, int]] = []
    for a, b in zip(first.tolist(), last.tolist()):
        start, stop = int(units.start[a]), int(units.stop[b])
        if stop - start >= UNIT_WORDS:
            left, right = around.get(int(units.digest[a])), around.get(int(units.digest[b]))
            if left:
                start -= _agree(units.before(a), left[0])
            elif origin[a] < a:  # never into the place that stays
                start = max(start - _agree(units.before(a), units.before(origin[a])),
                            int(units.stop[origin[a]]))
            if right:
                stop += _agree(units.after(b), right[1])
            elif origin[b] < b:
                stop += _agree(units.after(b), units.after(origin[b]))
        if spans and start <= spans[-1][1]:
            start, stop = spans[-1][0], max(stop, spans.pop()[1])
        spans.append((start, stop))
    return [(a, b) for a, b in spans if b - a >= min_words]


@F.pandas_udf(_UNITS)
def _divided(text: pd.Series) -> pd.DataFrame:
    units = [Units(t) for t in text]
    return pd.DataFrame({"digests": [u.digest for u in units],
                         "sizes": [(u.stop - u.start).astype(np.int32) for u in units]})


@F.pandas_udf(_LONGS)
def _outer(digests: pd.Series, sizes: pd.Series, earlier: pd.Series) -> pd.Series:
    """Digests at the ends of stretches that earlier documents have."""
    out = []
    for own, words, known in zip(digests, sizes, earlier):
        first, last, _ = stretches(own, known)
        stop = np.cumsum(words)
        long = stop[last] - stop[first] + words[first] >= UNIT_WORDS
        ends = np.unique(own[np.concatenate((first[long], last[long]))])
        out.append(ends[np.isin(ends, known)])
    return pd.Series(out)


@F.pandas_udf(_SURROUNDINGS)
def _surroundings(text: pd.Series, wanted: pd.Series) -> pd.Series:
    out = []
    for t, digests in zip(text, wanted):
        units = Units(t)
        found, place = np.unique(units.digest, return_index=True)
        out.append([{"digest": int(d), "before": units.before(i).tobytes(), "after": units.after(i).tobytes()}
                    for d, i in zip(found, place) if d in set(digests)])
    return pd.Series(out)


def without_repeats(docs: DataFrame, min_words: int = 25) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and the spans ``removed``.

    A passage goes if an earlier document, or an earlier place in the same one,
    has it in its original text; case and white space don't matter. It is found
    by any whole line, sentence or clause in it, so one of little more than
    ``min_words`` words that holds none may stay. Words that a cut brings
    together are not compared again.
    Spans are character offsets (start, stop) in the original text, so what
    stays can be traced back. All rows and columns of ``docs`` are kept, but for
    a column ``removed``, which is replaced. A null text stays null. Rows without
    an id come last, and each of several rows with one id is a document.
    """
    columns, docs = docs.columns, with_row(docs)
    texts = docs.filter(F.col("text").isNotNull()).select(F.col("__row").alias("of"), "text")
    units = staged(texts.select("of", _divided("text").alias("x")).select("of", "x.*"), "units")
    entries = units.select("of", F.explode(F.array_distinct("digests")).alias("digest"))
    firsts = staged(entries.groupBy("digest").agg(F.min("of").alias("first"), F.count(F.lit(1)).alias("n"))
                    .filter("n > 1"), "repeated-units")
    later = with_group_values(entries, firsts, "digest", "n").filter("of > first")
    earlier = staged(later.groupBy("of").agg(F.collect_list("digest").alias("earlier")), "later-units")

    outer = staged(units.join(earlier, "of").select(
        "of", F.explode(_outer("digests", "sizes", "earlier")).alias("digest")), "outer-units")
    wanted = outer.groupBy("digest").agg(F.count(F.lit(1)).alias("n"))
    wanted = staged(wanted.join(firsts.select("digest", "first"), "digest"), "wanted-units")
    places = wanted.groupBy(F.col("first").alias("of")).agg(F.collect_list("digest").alias("wanted"))
    around = texts.join(places, "of").select(F.explode(_surroundings("text", "wanted")).alias("x")).select("x.*")
    around = staged(around.join(wanted.select("digest", "n"), "digest"), "surroundings")
    around = with_group_values(outer, around, "digest", "n").groupBy("of") \
        .agg(F.collect_list(F.struct("digest", "before", "after")).alias("around"))
    repeats = earlier.join(around, "of", "left").select(
        F.col("of").alias("__of"), F.col("earlier").alias("__earlier"), F.col("around").alias("__around"))

    @F.pandas_udf(_CUT)
    def cut(text: pd.Series, earlier: pd.Series, around: pd.Series) -> pd.DataFrame:
        out = []
        for t, known, near in zip(text, earlier, around):
            spans = []
            if t is not None:
                words = {} if near is None else {
                    x["digest"]: [np.frombuffer(x[side], np.uint32) for side in ("before", "after")] for x in near}
                found = removed_words(Units(t), () if known is None else known, words, min_words)
                if found:
                    places = [m.start() for m in WORD.finditer(t)] + [len(t)]
                    spans = [(places[a], places[b]) for a, b in found]
            kept, at = [], 0
            for start, stop in spans:
                kept.append(t[at:start])
                at = stop
            out.append((t if not spans else "".join(kept) + t[at:],
                        [{"start": a, "stop": b} for a, b in spans]))
        return pd.DataFrame(out, columns=["text", "removed"])

    # Marked so that a later filter on the result doesn't evaluate the cut twice.
    joined = docs.join(repeats, F.col("__row") == F.col("__of"), "left") \
        .withColumn("__cut", cut.asNondeterministic()("text", "__earlier", "__around"))
    return joined.select(*[F.col("__cut.text").alias(c) if c == "text" else F.col(c)
                           for c in columns if c != "removed"], F.col("__cut.removed").alias("removed"))
