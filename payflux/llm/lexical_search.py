"""Ranked full-text search with a block-max index.

The index consists of segments of a bounded number of words, so it grows by
adding segments, and each is searched on its own. A segment numbers its
documents by length. For every term it keeps a compressed list of documents
and occurrences, cut into blocks, with the highest number of occurrences per
block. Since a block's documents are about equally long, this and the shortest
length bound their scores tightly.

A query reads a segment's lists from the most to the least telling. Once the
lists that are left can't lift a new document into the best ones, they only
add to documents already found, and only those blocks are decompressed whose
bounds still matter for one of them. The best documents of all segments are
then merged.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payflux.llm.staging import staged
from payflux.llm.tokens import LETTERS_AND_DIGITS, word_hashes

#: Documents per block of a list.
BLOCK = 128
#: So many queries are worked off together; so many segments share a join key.
QUERY_BLOCK, SALT_SEGMENTS = 256, 256

MOST_TASKS = 20_000

#: Stands for a missing document id, which is ranked like the lowest one.
_NO_ID = -(1 << 63)

#: ``term`` is null in a segment's own row, whose ``heads`` are the lengths of its documents and
#: whose ``data`` are their ids.
_INDEX = "segment long, term long, docs long, words long, heads binary, data binary"
_HEAD = np.dtype([("doc", "<u4"), ("offset", "<u4"), ("most", "<u4")])


def terms_of(text: str | None) -> np.ndarray:
    """Hashes of the terms of a text: runs of ASCII letters (A-Z as a-z), digits and other characters."""
    return word_hashes((text or "").encode("utf-8", "surrogatepass").lower(), LETTERS_AND_DIGITS)


def packed_numbers(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``values`` in seven bits per byte, the last byte below 128; and the bytes that each takes."""
    size = np.ones(len(values), np.int64)
    for bits in (7, 14, 21, 28):
        size += values >= 1 << bits
    starts = np.cumsum(size) - size
    out = np.empty(int(size.sum()), np.uint8)
    for k in range(int(size.max(initial=0))):
        on = np.flatnonzero(size > k)
        out[starts[on] + k] = (values[on] >> 7 * k & 127) | np.where(size[on] > k + 1, 128, 0)
    return out, size


def unpacked_numbers(data: np.ndarray) -> np.ndarray:
    """Inverse of :func:`packed_numbers`."""
    stops = np.flatnonzero(data < 128) + 1
    if len(stops) == len(data):
        return data.astype(np.int64)
    starts = np.concatenate(([0], stops[:-1]))
    place = np.arange(len(data)) - np.repeat(starts, stops - starts)
    return np.add.reduceat((data & 127).astype(np.int64) << 7 * place, starts)


def _segment(number: int, ids: list[int], texts: list[np.ndarray]) -> pd.DataFrame:
    """Index rows of one segment."""
    order = np.argsort([len(t) for t in texts], kind="stable")
    lengths = np.array([len(texts[i]) for i in order])
    terms = np.concatenate([texts[i] for i in order])
    docs = np.repeat(np.arange(len(order)), lengths)
    by_term = np.argsort(terms, kind="stable")
    terms, docs = terms[by_term], docs[by_term]

    new = np.flatnonzero(np.concatenate(([True], (np.diff(terms) != 0) | (np.diff(docs) != 0))))
    times = np.diff(np.concatenate((new, [len(terms)])))
    terms, docs = terms[new], docs[new]
    lists = np.flatnonzero(np.concatenate(([True], np.diff(terms) != 0)))
    held = np.diff(np.concatenate((lists, [len(terms)])))
    place = np.arange(len(terms)) - np.repeat(lists, held)
    blocks = np.flatnonzero(place % BLOCK == 0)
    steps = np.diff(docs, prepend=0)
    steps[blocks] = docs[blocks]

    data, size = packed_numbers(np.stack((steps, times), axis=1).ravel())
    ends = np.cumsum(size)[1::2]
    starts = np.concatenate(([0], ends[:-1]))
    heads = np.empty(len(blocks), _HEAD)
    heads["doc"] = docs[blocks]
    heads["offset"] = starts[blocks] - np.repeat(starts[lists], -(-held // BLOCK))
    heads["most"] = np.maximum.reduceat(times, blocks)

    head_at = np.concatenate(([0], np.cumsum(-(-held // BLOCK)))) * _HEAD.itemsize
    data_at = np.concatenate((starts[lists], [len(data)]))
    heads, data = heads.tobytes(), data.tobytes()
    rows = pd.DataFrame({
        "segment": number, "term": pd.array(terms[lists].view(np.int64), "Int64"), "docs": held, "words": 0,
        "heads": [heads[a:b] for a, b in zip(head_at[:-1].tolist(), head_at[1:].tolist())],
        "data": [data[a:b] for a, b in zip(data_at[:-1].tolist(), data_at[1:].tolist())]})
    own = pd.DataFrame({
        "segment": [number], "term": pd.array([None], "Int64"), "docs": [len(order)],
        "words": [int(lengths.sum())], "heads": [lengths.astype("<u4").tobytes()],
        "data": [np.array(ids, "<i8")[order].tobytes()]})
    return pd.concat([own, rows])


def _indexer(segment_words: int) -> Callable:
    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        ids, texts, words = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                terms = terms_of(text)
                if len(terms):
                    ids.append(doc_id)
                    texts.append(terms)
                    words += len(terms)
                if words >= segment_words:
                    yield _segment(number, ids, texts)
                    ids, texts, words, number = [], [], 0, number + 1
        if texts:
            yield _segment(number, ids, texts)
    return index


def indexed(docs: DataFrame, segment_words: int = 2_000_000) -> DataFrame:
    """Index of ``docs`` (``doc_id``, ``text``), written once; texts without terms are left out.

    A segment takes documents until they hold ``segment_words`` words.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), "text")
    return staged(rows.mapInPandas(_indexer(segment_words), _INDEX), "search-index")


class _Postings:
    """One term's list in a segment."""

    def __init__(self, row, norms: np.ndarray):
        self.heads, self.weight, self.norms = np.frombuffer(row.heads, _HEAD), row.weight, norms
        self.data, self.docs = np.frombuffer(row.data, np.uint8), row.docs
        # The first document of a block is its shortest.
        self.bounds = self._scores(self.heads["most"].astype(np.int64), self.heads["doc"])
        self.bound = int(self.bounds.max())
        self.whole = None

    def _scores(self, times: np.ndarray, docs: np.ndarray) -> np.ndarray:
        return self.weight * (1_000_000_000 * times // (1000 * times + 8 * self.norms[docs]))

    def read(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and their scores in the given blocks."""
        ends = np.append(self.heads["offset"][1:], len(self.data))
        data = np.concatenate([self.data[self.heads["offset"][b]:ends[b]] for b in blocks]) \
            if len(blocks) < len(self.heads) else self.data
        numbers = unpacked_numbers(data)
        held = np.minimum(BLOCK, self.docs - BLOCK * blocks)
        total = np.cumsum(numbers[::2])
        before = np.concatenate(([0], total[np.cumsum(held)[:-1] - 1]))
        docs = total - np.repeat(before, held)
        return docs, self._scores(numbers[1::2], docs)

    def read_all(self) -> tuple[np.ndarray, np.ndarray]:
        if self.whole is None:
            self.whole = self.read(np.arange(len(self.heads)))
        return self.whole


def _nth_best(scores: np.ndarray, n: int) -> int:
    return int(np.partition(scores, -n)[-n]) if len(scores) >= n else 0


def best_in_segment(lists: list[_Postings], docs: int, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that can be among the ``top`` best ones of a segment, with their scores."""
    lists = sorted(lists, key=lambda p: -p.bound)
    rest = np.cumsum([0, *[p.bound for p in reversed(lists)]])[::-1].tolist()
    scores, least, at = np.zeros(docs, np.int64), 0, 0
    while at < len(lists) and rest[at] >= least:  # a document not seen yet could still get in
        found, gained = lists[at].read_all()
        scores[found] += gained
        at += 1
        least = _nth_best(scores, top)
    hopeful = np.flatnonzero((scores > 0) & (scores + rest[at] >= least))
    for i in range(at, len(lists)):
        p = lists[i]
        block = np.searchsorted(p.heads["doc"], hopeful, side="right") - 1
        most = scores[hopeful] + np.where(block >= 0, p.bounds[block], 0) + rest[i + 1]
        hopeful, block = hopeful[most >= least], block[most >= least]
        wanted = np.unique(block[block >= 0])
        if len(wanted):
            found, gained = p.read(wanted)
            scores[found] += gained
            least = max(least, _nth_best(scores[hopeful], top))
    hopeful = hopeful[scores[hopeful] >= max(1, least)]
    return hopeful, scores[hopeful]


def _searcher(docs: int, words: int, top: int) -> Callable:
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        own = rows[rows["weight"].isna()].iloc[0]
        lengths = np.frombuffer(own.heads, "<u4").astype(np.int64)
        ids = np.frombuffer(own.data, "<i8")
        norms = 10 + 90 * lengths * docs // words
        lists: dict[int, list[_Postings]] = {}
        for row in rows[rows["weight"].notna()].astype({"weight": np.int64}).itertuples():
            postings = _Postings(row, norms)
            for query in row.queries:
                lists.setdefault(query, []).append(postings)
        out = []
        for query, wanted in lists.items():
            found, scores = best_in_segment(wanted, len(ids), top)
            order = np.lexsort((ids[found], -scores))[:top]
            out.append(pd.DataFrame({"query": query, "doc_id": ids[found][order], "score": scores[order]}))
        return pd.concat(out) if out else pd.DataFrame({"query": [], "doc_id": [], "score": []})
    return search


def _distinct_terms(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: np.unique(terms_of(t)).view(np.int64))


def ranked(index: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` best documents of an ``index`` for each row of ``items`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal
    scores rank by ``doc_id``, and documents that share no telling term with
    the item are left out. A term weighs more the fewer documents hold it,
    and its occurrences count less in long documents. Repeated items are each
    searched for. Documents without an id come before others of equal score.
    Terms are compared by 64-bit hashes.
    """
    size = index.filter("term is null").agg(F.sum("docs"), F.sum("words"), F.count(F.lit(1))).first()
    docs, words, segments = (n or 0 for n in size)
    queries = staged(items.select(F.monotonically_increasing_id().alias("query"), "item_id",
                                  F.pandas_udf(_distinct_terms, "array<long>")("text").alias("terms")), "queries")
    blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))
    salts = max(1, math.ceil(segments / SALT_SEGMENTS))

    # A common term has a list in every segment, so lists are joined by term and a share of segments.
    every_salt = F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt")
    salt = F.pmod(F.xxhash64("segment"), F.lit(salts)).cast("int")
    asked = queries.select("query", F.explode("terms").alias("asked"))
    lists = index.filter("term is not null").withColumn("of", salt)
    same = (F.col("term") == F.col("asked")) & (F.col("of") == F.col("salt"))
    held = lists.join(asked.select("asked").distinct().select("asked", every_salt), same) \
        .groupBy("asked").agg(F.sum("docs").alias("held"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * docs + 2) / (2 * F.col("held") + 1)))
    block = F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int")
    wanted = asked.join(held.select(F.col("asked").alias("known"), weight.alias("weight")),
                        F.col("asked") == F.col("known")) \
        .groupBy("asked", "weight", block.alias("block")).agg(F.collect_list("query").alias("queries"))
    wanted = staged(wanted, "wanted").select("*", every_salt)

    columns = ["segment", "block", "docs", "heads", "data", "weight", "queries"]
    own = index.filter("term is null").select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
        F.lit(None).cast("long").alias("weight"), F.array().cast("array<long>").alias("queries"))
    # Searching takes much time per byte, so small groups aren't put together into few tasks.
    tasks = min(MOST_TASKS, max(1, segments * blocks))
    found = lists.join(wanted, same).select(*columns).unionByName(own.select(*columns)) \
        .repartition(tasks, "segment", "block").groupBy("segment", "block") \
        .applyInPandas(_searcher(docs, words, top), "query long, doc_id long, score long")
    best = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
    found = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return found.join(queries.select(F.col("query").alias("of"), "item_id"), F.col("query") == F.col("of")) \
        .select("item_id", "rank", F.when(F.col("doc_id") != _NO_ID, F.col("doc_id")).alias("doc_id"), "score")
