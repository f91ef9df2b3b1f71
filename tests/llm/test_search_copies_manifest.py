"""Search, exact copies and the Merkle manifest against plain versions of their results."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from payflux.llm import digest_index, jobs, lexical_search, merkle_manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, tree string"
ITEMS = "item_id long, text string, query string"


def _texts(seed: int, count: int, longest: int) -> list[str]:
    """Made-up texts whose words differ in how common they are."""
    draw = random.Random(seed)
    words = [f"{c}{d}" for c in "abcDEÉß" for d in range(30)]
    chances = [1 / (i + 1) for i in range(len(words))]
    return [" ".join(draw.choices(words, chances, k=draw.randint(1, longest))) for _ in range(count)]


ODD = [None, "", " \n ", "One, two; ONE!", "one, two; one!", "É", "é", "x" * 5000, "a_b`c[d]0"]


def _docs(spark, texts, shuffled=True):
    rows = [(i - 3, t, "en" if i % 2 else None, None if i % 7 == 0 else f"s{i % 3}",
             None if t is None else len(t), "x", "y") for i, t in enumerate(texts)]
    if shuffled:
        random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


def _plain_terms(text):
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def _plain_search(docs, items, top=10):
    terms = {i: Counter(_plain_terms(t)) for i, t in docs}
    terms = {i: c for i, c in terms.items() if c}
    held = Counter(t for c in terms.values() for t in c)
    n_docs, n_terms = len(terms), sum(sum(c.values()) for c in terms.values())
    out = []
    for item, text in items:
        scores = []
        for i, c in terms.items():
            m = 10 + 90 * sum(c.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(_plain_terms(text)) if t in c)
            if score > 0:
                scores.append((-score, i))
        out += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:top])]
    return sorted(out)


@pytest.mark.parametrize("segment", [300, 2_000_000])
def test_search_equals_scoring_every_document(spark, monkeypatch, segment):
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK", 5)
    monkeypatch.setattr(lexical_search, "SALT_SEGMENTS", 2)
    texts = [*ODD, *_texts(1, 1500, 40), *_texts(2, 20, 3000), *["a0 b1"] * 30]
    docs = _docs(spark, texts).coalesce(2)
    items = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*_texts(3, 12, 20), "a0 B1", None, "", "zz"])], ITEMS)
    got = lexical_search.ranked(lexical_search.indexed(docs, segment), items)
    want = _plain_search([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    assert sorted(map(tuple, got.collect())) == want


def test_common_terms_are_left_compressed_where_bounds_allow(monkeypatch):
    draw = np.random.default_rng(0)
    lengths = np.sort(draw.integers(5, 200, 5000))
    texts = [np.concatenate(([1], np.full(4, 2 if i % 500 else 3), np.arange(10, 5 + n))).astype(np.uint64)
             for i, n in enumerate(lengths)]
    rows = lexical_search._segment(0, list(range(5000)), texts)
    norms = 10 + 90 * lengths * 5000 // int(lengths.sum())
    read = []
    whole = lexical_search._Postings.read
    monkeypatch.setattr(lexical_search._Postings, "read", lambda p, b: read.append(len(b)) or whole(p, b))
    lists = [lexical_search._Postings(next(rows[rows["term"] == t].assign(weight=w).itertuples()), norms)
             for t, w in ((1, 5), (3, 6000))]
    found, _ = lexical_search.best_in_segment(lists, 5000, 3)
    assert len(found) and max(read) < len(lists[0].heads)


def test_search_of_documents_without_an_id_or_without_any(spark):
    docs = _docs(spark, ["a b", "a b", "c"])
    lost = docs.withColumn("doc_id", F.lit(None).cast("long"))
    items = spark.createDataFrame([(None, "a", "x"), (None, "a", "x")], ITEMS)
    got = lexical_search.ranked(lexical_search.indexed(lost.union(docs)), items).collect()
    assert sorted((r.rank, r.doc_id is None) for r in got) == [(1, True)] * 2 + [(2, True)] * 2 + [(3, False)] * 2 + [(4, False)] * 2
    assert lexical_search.ranked(lexical_search.indexed(docs.limit(0)), items).count() == 0
    assert lexical_search.ranked(lexical_search.indexed(docs), items.limit(0)).count() == 0


def test_numbers_of_any_size_are_packed(spark):
    values = np.array([0, 1, 127, 128, 16383, 16384, 2 ** 21, 2 ** 28, 2 ** 32 - 1, 5])
    data, size = lexical_search.packed_numbers(values)
    assert lexical_search.unpacked_numbers(data).tolist() == values.tolist() and size.sum() == len(data)


def _saved(spark, tmp_path, docs):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


def _lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def test_of_equal_texts_the_latest_stays(spark, tmp_path):
    texts = [*ODD, *_texts(1, 50, 4), *["Copy"] * 2500, "copy", "COPY"]
    got = jobs.exact_copies(spark, _saved(spark, tmp_path, _docs(spark, texts))).collect()
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(_lower(t), []).append(i - 3)
    want = [(i, max(g), len(g), i == max(g), sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g]
    assert sorted(map(tuple, got)) == sorted(want)


def test_later_loads_are_compared_with_the_index(spark, tmp_path):
    path = f"{tmp_path}/index"
    first, second = _docs(spark, ["a", "b", "b", None]), _docs(spark, ["b", "", "c", "c"])
    loads = []
    for name, docs in (("one", first), ("two", second), ("two", second)):  # the last is a rerun
        loads.append(digest_index.entries(docs, F.col("text"), F.lit(name)))
        digest_index.add(loads[-1], path)
    index = digest_index.opened(spark, path)
    assert index.count() == index.select("digest").distinct().count() == 4
    for load in loads[1:]:
        got = sorted((r.doc_id, r.keep_id, r.kept) for r in digest_index.judged(load, path).collect())
        assert got == [(-3, -1, False), (-2, 0, False), (-1, 0, False), (0, 0, True)]


def test_one_of_repeated_rows_and_of_rows_without_an_id_stays(spark, tmp_path):
    docs = _docs(spark, ["a", "b"])
    lost = docs.withColumn("doc_id", F.lit(None).cast("long")).withColumn("text", F.lit("c"))
    rows = digest_index.entries(docs.union(docs).union(lost), F.col("text"), F.lit("all"))
    digest_index.add(rows, f"{tmp_path}/index")
    got = digest_index.judged(rows, f"{tmp_path}/index")
    assert got.count() == 6 and got.filter("kept").select("digest").distinct().count() == 3 == got.filter("kept").count()


def _hashed(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _plain_tree(leaves):
    """Root of a tree, and per leaf the (siblings before, siblings after) of every level."""
    paths, own, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for i, at in enumerate(own):
            run = at // 16 * 16
            paths[i].append(("".join(nodes[run:at]), "".join(nodes[at + 1:run + 16])))
        own = [at // 16 for at in own]
        nodes = [_hashed(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def _plain_leaf(r, text):
    values = [None if v is None else str(v) for v in (r.doc_id, r.source, r.lang, r.n_chars, text)]
    return _hashed(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def test_manifest_equals_a_tree_built_row_by_row(spark, tmp_path):
    docs = _docs(spark, [*ODD, *_texts(1, 1000, 5)])
    # Trees of 1, 16, 17 and more leaves
    source = F.when(F.col("doc_id") == 5, "ü").when(F.col("doc_id").between(10, 25), "z") \
        .when(F.col("doc_id").between(30, 46), "").otherwise(F.col("source"))
    docs = docs.withColumn("source", source)
    got = {r.doc_id: r for r in jobs.document_manifest(spark, _saved(spark, tmp_path, docs)).collect()}
    groups = {}
    for r in sorted(docs.collect(), key=lambda r: r.doc_id):
        groups.setdefault(r.source, []).append(r)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _plain_tree([_plain_leaf(r, r.text) for r in groups[s]]) for s in names}
    root, upper = _plain_tree([trees[s][0] for s in names])
    assert len(got) == docs.count()
    for s, above in zip(names, upper):
        for r, below in zip(groups[s], trees[s][1]):
            leaf, path = _plain_leaf(r, r.text), [*below, *above]
            changed = crc32(str(r.doc_id).encode()) % 5 == 0 and r.text is not None
            node = _plain_leaf(r, _lower(r.text)) if changed else leaf
            for before, after in path:
                node = _hashed(before, node, after)
            proof = _hashed(*[x for step in path for x in step])
            assert tuple(got[r.doc_id]) == (r.doc_id, leaf, trees[s][0], root, proof, node, node == root)


def test_manifest_of_few_and_repeated_rows(spark, tmp_path):
    docs = _docs(spark, ["a"])
    alone = jobs.document_manifest(spark, _saved(spark, tmp_path, docs)).first()
    assert alone.leaf == alone.subroot == alone.root and alone.proof_sha256 == _hashed("")
    rows = _docs(spark, ["a", "b"]).withColumn("doc_id", F.lit(None).cast("long"))
    rows = rows.union(rows).withColumn("path", F.lit("x"))
    found = merkle_manifest.proved(rows, "tree", ["doc_id"], "text").withColumn(
        "again", merkle_manifest.folded(F.col("text"), F.col("path")))
    assert found.count() == found.filter("again = root").count() == 4
    assert merkle_manifest.proved(rows.limit(0), "tree", ["doc_id"], "text").count() == 0
