"""Joining near-duplicate documents by the Jaccard similarity of word n-grams.

1. Every text becomes a set of word n-grams, a digest of that set and MinHash
   bands. Texts with equal sets form one class and go on as one.
2. Classes that share a band are candidates. Instead of pairs, each is linked
   to the least class of the band, its lead. Linked classes form clusters; one
   too large for a tile falls apart into the followers of each lead, so a long
   chain of documents, each like the next only, stays cheap.
3. These groups are compared on their full n-gram sets, in tiles of bounded
   size: small groups share a tile, the followers of a very common band are cut
   into blocks and every two blocks meet in one. A tile returns sums and a
   representative per class, never pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payflux.llm.graph import components
from payflux.llm.staging import map_texts, staged, with_row
from payflux.llm.tokens import mixed, ngram_set

#: A tile compares about so many documents and n-grams of each of two blocks.
BLOCK_DOCS, BLOCK_GRAMS = 512, 1 << 18

_SIGNED = "n_grams long, key_a long, key_b long, bands array<long>"
_TILE = "doc_id long, links long, root long"


def bands_for(threshold: float, recall: float, most_hashes: int = 256) -> tuple[int, int]:
    """(bands, rows): most rows with which pairs at ``threshold`` are found with ``recall``."""
    for rows in range(16, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold ** rows))
        if bands * rows <= most_hashes:
            return bands, rows
    raise ValueError("no banding reaches this recall with so few hashes")


def band_hashes(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit hash per band of the MinHash signature of an n-gram set."""
    seeds = mixed(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64)).astype(np.uint32)
    factors, shifts = seeds[:bands * rows] | np.uint32(1), seeds[bands * rows:]
    low = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.full(bands * rows, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 256):
        part = low[at:at + 256, None] * factors + shifts
        np.minimum(least, part.min(axis=0), out=least)
    out = np.arange(bands, dtype=np.uint64)
    for column in least.reshape(bands, rows).T:
        out = mixed(out * np.uint64(0x2545F4914F6CDD1D) + column)
    return out


def _signer(ngram: int, bands: int, rows: int) -> Callable:
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                grams = ngram_set(text, ngram)
                a, b = grams.sum(dtype=np.uint64), mixed(grams).sum(dtype=np.uint64)
                out.append((doc_id, len(grams), a.astype(np.int64), b.astype(np.int64),
                            band_hashes(grams, bands, rows).view(np.int64) if len(grams) else None))
            yield pd.DataFrame(out, columns=["doc_id", "n_grams", "key_a", "key_b", "bands"])
    return sign


def similar(left: list[np.ndarray], right: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which sets of ``left`` reach the Jaccard ``threshold`` with which of ``right``."""
    sizes = [np.array([len(s) for s in side]) for side in (left, right)]
    shared = np.zeros((len(left), len(right)), np.float32)
    if shared.size == 1:
        shared[:] = len(np.intersect1d(left[0], right[0], assume_unique=True))
    else:
        grams, place = np.unique(np.concatenate(left + right), return_inverse=True)
        doc = np.repeat(np.arange(len(left) + len(right)), np.concatenate(sizes))
        order = np.argsort(place, kind="stable")
        place, doc = place[order], doc[order]
        for at in range(0, len(grams), 4096):
            a, b = np.searchsorted(place, (at, at + 4096))
            has = np.zeros((len(left) + len(right), min(4096, len(grams) - at)), np.float32)
            has[doc[a:b], place[a:b] - at] = 1
            shared += has[:len(left)] @ has[len(left):].T
    union = sizes[0][:, None] + sizes[1][None, :] - shared.astype(np.float64)
    return shared >= threshold * union - 1e-9


def met_before(left: list[np.ndarray], right: list[np.ndarray], group: int) -> np.ndarray:
    """Which of ``left`` share a lead less than ``group`` with which of ``right``."""
    held = [np.concatenate([np.asarray(x, np.int64) for x in side]) for side in (left, right)]
    leads = np.intersect1d(*[h[h < group] for h in held])
    if not len(leads):
        return np.zeros((len(left), len(right)), bool)
    has = [np.array([np.isin(leads, x) for x in side], np.float32) for side in (left, right)]
    return has[0] @ has[1].T > 0


def _comparer(ngram: int, threshold: float) -> Callable:
    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (group, i, j), docs in tile.drop_duplicates(["doc_id", "of", "i", "j"]).groupby(["of", "i", "j"]):
            sets = [ngram_set(t, ngram) for t in docs["text"]]
            ids, copies = docs["doc_id"].to_numpy(), docs["copies"].to_numpy()
            block = docs["block"].to_numpy()
            a, b = np.flatnonzero(block == i), np.flatnonzero(block == j)
            if not len(a) or not len(b):
                continue
            match = similar([sets[k] for k in a], [sets[k] for k in b], threshold)
            leads = docs["leads"].to_numpy()
            match &= ~met_before(list(leads[a]), list(leads[b]), group)
            if i == j:
                np.fill_diagonal(match, False)
                links, root = match @ copies, ids.copy()
            else:
                links, root = np.zeros(len(ids), np.int64), ids.copy()
                links[a], links[b] = match @ copies[b], match.T @ copies[a]
            while True:  # the least id that any chain of matches reaches
                before = root.copy()
                top = np.iinfo(np.int64).max
                root[a] = np.minimum(root[a], np.where(match, root[b][None, :], top).min(axis=1))
                root[b] = np.minimum(root[b], np.where(match, root[a][:, None], top).min(axis=0))
                if (root == before).all():
                    break
            out.append(pd.DataFrame({"doc_id": ids, "links": links, "root": root}))
        return pd.concat(out) if out else pd.DataFrame({"doc_id": [], "links": [], "root": []})
    return compare


def _with_blocks(members: DataFrame) -> DataFrame:
    """``members`` with the number of ``blocks`` that their group ``of`` takes."""
    sizes = members.groupBy(F.col("of").alias("group")).agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK_DOCS), F.ceil(F.sum("n_grams") / BLOCK_GRAMS))
        .cast("int").alias("blocks"))
    return members.join(sizes, F.col("of") == F.col("group")).drop("group")


def near_duplicates(docs: DataFrame, ngram: int = 5, threshold: float = 0.8,
                    recall: float = 0.999) -> DataFrame:
    """Class and number of links of each document of ``docs`` (``doc_id``, ``text``).

    Words are lower-cased and split at white space. Two documents are linked
    if their n-gram sets have at least ``threshold`` Jaccard similarity;
    ``n_links`` counts a document's partners, copies included. ``class_id`` is
    the least ``doc_id`` that a chain of links reaches. A document without
    words has no links and its own id as its class; all ids are integers. Rows
    that share an id are documents of their own, and so are those without one,
    whose class is null unless a document with an id belongs to it.
    """
    numbered = with_row(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    found = _classes(numbered.select(F.col("__row").alias("doc_id"), "text"), ngram, threshold, recall)
    if numbered.filter(~F.col("__row").eqNullSafe(F.col("doc_id"))).isEmpty():
        return found
    ids = numbered.select("__row", F.col("doc_id").alias("id"))
    firsts = ids.toDF("__first", "class")
    return found.join(ids, F.col("doc_id") == F.col("__row")) \
        .join(firsts, F.col("class_id") == F.col("__first")) \
        .select(F.col("id").alias("doc_id"), F.col("class").alias("class_id"), "n_links", "n_grams")


def _classes(texts: DataFrame, ngram: int, threshold: float, recall: float) -> DataFrame:
    """``near_duplicates`` of ``texts``, no two of which share a ``doc_id``."""
    bands, rows = bands_for(threshold, recall)
    signed = staged(map_texts(texts, _signer(ngram, bands, rows), _SIGNED), "signatures")
    keys = ["key_a", "key_b", "n_grams"]
    sets = signed.filter("n_grams > 0").groupBy(*keys) \
        .agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"),
             F.any_value("bands").alias("bands"))
    sets = staged(sets, "sets")

    entries = sets.select("first", F.posexplode("bands").alias("band", "hash"))
    leads = entries.groupBy(F.col("band").alias("b"), F.col("hash").alias("h")) \
        .agg(F.min("first").alias("lead"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    near = entries.join(leads, (F.col("band") == F.col("b")) & (F.col("hash") == F.col("h"))) \
        .select(F.col("first").alias("u"), F.col("lead").alias("v")).distinct()
    near = staged(near, "followers")
    clusters = staged(components(near), "clusters")

    sized = sets.select("first", "copies", "n_grams") \
        .join(clusters, F.col("first") == F.col("node")).drop("node")
    whole = _with_blocks(sized.withColumn("of", F.col("root")))
    small = whole.filter("blocks = 1").withColumn("leads", F.array("of"))
    followers = near.groupBy("u").agg(F.collect_list("v").alias("leads"))
    large = whole.filter("blocks > 1").drop("of", "blocks").join(followers, F.col("first") == F.col("u")) \
        .drop("u").withColumn("of", F.explode("leads"))
    members = staged(small.unionByName(_with_blocks(large)), "members")
    bins = max(1, (members.agg(F.sum("n_grams")).first()[0] or 0) // BLOCK_GRAMS)
    block = F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(
        F.least("block", k).alias("i"), F.greatest("block", k).alias("j")))
    members = members.withColumn("block", block).select(
        "first", "copies", "of", "leads", "block", "blocks", F.explode(meets).alias("m")) \
        .select("first", "copies", "of", "leads", "block", "m.i", "m.j",
                F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("of"), F.lit(bins)))
                .otherwise(F.xxhash64("of", "m.i", "m.j")).alias("tile"))
    compared = texts.join(members, F.col("doc_id") == F.col("first")).drop("first") \
        .groupBy("tile").applyInPandas(_comparer(ngram, threshold), _TILE)
    compared = staged(compared, "compared")

    links = compared.groupBy(F.col("doc_id").alias("node")).agg(F.sum("links").alias("links"))
    linked = components(compared.select(F.col("doc_id").alias("u"), F.col("root").alias("v")))
    classes = links.join(linked, "node")
    found = sets.drop("bands").join(classes, F.col("first") == F.col("node"), "left").select(
        *[F.col(k).alias(f"_{k}") for k in keys], F.coalesce("root", "first").alias("class"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    same = F.col("key_a") == F.col("_key_a")
    for k in keys[1:]:
        same = same & (F.col(k) == F.col(f"_{k}"))
    return signed.drop("bands").join(found, same, "left").select(
        "doc_id", F.coalesce("class", "doc_id").alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("n_links"), "n_grams")
