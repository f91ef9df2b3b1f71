"""Every corpus operator against a plain version of its result, on small made-up texts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from payflux.llm import (
    decontamination, graph, jobs, language_id, ngram_join, packing, quality_classifier, quality_rules,
    sharding, substring_dedup, toxicity, url_filter,
)

SCHEMA = "doc_id long, text string, lang string, source string, shard string, removed int"


def _prose(seed: int, words: int, letters: str = "abcdefgh") -> str:
    """Made-up words in sentences of ten."""
    draw = random.Random(seed)
    made = ["".join(draw.choices(letters, k=draw.randint(2, 6))) for _ in range(words)]
    return " ".join(w + "." if i % 10 == 9 else w for i, w in enumerate(made))


def _docs(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame(
        [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 5 else None, "x", 7)
         for i, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n ", "one", "é́ İ ﬁ, it's 3.5?!", "a a a a a a", "x" * 5000, _prose(1, 3000)]


@pytest.fixture(scope="module")
def odd(spark):
    return _docs(spark, [*ODD, _prose(2, 80), _prose(2, 80)])


def test_all_operators_take_an_empty_table(spark, odd):
    none = odd.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, label int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string")
    results = [
        quality_rules.judged(none, labels), quality_classifier.scored(none, labels),
        packing.packed(none), decontamination.contaminated(none, items),
        url_filter.judged(pages, pages), substring_dedup.without_repeats(none),
        sharding.placed(none, "doc_id", sharding.balanced_tree(8)), ngram_join.near_duplicates(none),
        language_id.identified(none, none),
        toxicity.graded(none, none.withColumn("toxic", F.lit(1)))]
    assert [r.count() for r in results] == [0] * len(results)


def test_quality_measures_match_a_plain_count(spark, odd):
    got = {r.doc_id: r for r in quality_rules.measures(odd, F.col("lang")).collect()}
    for r in odd.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1
                   for j in range(i, i + 3)}
        assert (got[r.doc_id].n_words, got[r.doc_id].n_repeat_words) == (len(words), len(covered))


def test_binomial_test_is_exact(spark):
    from math import comb
    rows = spark.createDataFrame([(0, 100), (2, 100), (3, 400), (90, 100)], "k long, n long")
    got = [r[0] for r in rows.select(quality_rules.at_most(F.col("k"), F.col("n"), 0.05)).collect()]
    want = [sum(comb(n, i) * 0.05 ** i * 0.95 ** (n - i) for i in range(k + 1))
            for k, n in ((0, 100), (2, 100), (3, 400))]
    assert np.allclose(got, [*want, 1.0])


def test_cutoffs_reject_bad_documents_and_spare_good_ones(spark):
    good = [_prose(i, 60) for i in range(4000)]
    bad = [_prose(i, 60).replace(" ", "&& ") for i in range(20)]
    docs = _docs(spark, good + bad).withColumn("lang", F.lit("en"))
    labels = docs.select("doc_id", F.when(F.col("doc_id") < 4000, 1).otherwise(0).alias("quality"))
    kept = {r.doc_id for r in quality_rules.judged(docs, labels).filter("kept").collect()}
    assert kept == set(range(4000))
    few = quality_rules.judged(docs.filter("doc_id >= 3990"), labels.filter("doc_id >= 3990"))
    assert few.filter("kept").count() == 30  # ten good labels certify no cutoff


def test_packed_pieces_restore_every_document(spark, odd):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = packing.packed(odd, window=256, packet_tokens=50).toPandas()
    for r in odd.collect():
        own = pieces[pieces["doc_id"] == r.doc_id].sort_values("start")
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, packing.END_ID]
        assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == ids
        assert (own["doc_tokens"] == len(ids)).all()
    ends = pieces.sort_values(["sequence_id", "offset"])
    at = ends["sequence_id"] * 256 + ends["offset"]
    assert at.tolist() == [0, *np.cumsum(ends["length"])[:-1]]


def test_words_have_the_ids_that_the_tokenizer_gives_them():
    words = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    draw = random.Random(1)
    signs = [*"éÀñßÿµªſabcXYZ  .,'s0195-_<|>\n\t \u0085İΣσßéñ中😀ŒǅﬁA", "\u0301", "\u0307", "<|endoftext|>", "<|ENDOFTEXT|>",
             "'ll", "\0", "\x1c", "\u200b", "क़", "\u1100", "\u1161", "TAKSİ."]
    texts = ["".join(draw.choices(signs, k=draw.randint(0, 40))) for _ in range(5000)]
    for at in range(0, len(texts), 50):
        got = words.encode(texts[at:at + 50])
        want = [words.tokenizer.encode(t, add_special_tokens=False).ids for t in texts[at:at + 50]]
        assert [x.tolist() for x in got] == want


def test_full_word_cache_starts_anew(monkeypatch):
    monkeypatch.setattr(packing, "CACHE_WORDS", 50)
    monkeypatch.setattr(packing, "SLOTS", 16)
    words = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for seed in range(20):
        texts = [_prose(seed, 40), "", _prose(seed % 3, 9)]
        want = [words.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
        assert [x.tolist() for x in words.encode(texts)] == want


def test_windows_hold_the_mixture_asked_for(spark):
    docs = _docs(spark, [_prose(i, 200) for i in range(300)]).withColumn(
        "source", F.when(F.col("doc_id") % 3 == 0, "a").otherwise("b"))
    pieces = packing.packed(docs, window=2048, mixture={"a": 0.5, "b": 0.5})
    share = pieces.groupBy("sequence_id").agg(
        (F.sum(F.when(F.col("source") == "a", F.col("length")).otherwise(0)) / F.sum("length")).alias("a")).toPandas()
    total = pieces.groupBy("source").agg(F.sum("length")).toPandas().set_index("source").iloc[:, 0]
    both = share[share["sequence_id"] < 2 * total["a"] // 2048 - 1]["a"]
    assert len(both) > 10 and both.between(0.3, 0.7).all() and abs(both.mean() - 0.5) < 0.02


def test_repeated_rows_and_rows_without_an_id_are_each_packed(spark):
    docs = _docs(spark, [_prose(1, 300), "two", None])
    docs = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None).cast("long")))
    pieces = packing.packed(docs, window=256).toPandas()
    ends = pieces.sort_values(["sequence_id", "offset"])
    at = ends["sequence_id"] * 256 + ends["offset"]
    assert at.tolist() == [0, *np.cumsum(ends["length"])[:-1]]
    tokens = pieces[pieces["doc_id"] == 0]["doc_tokens"].iloc[0]
    assert pieces.groupby("doc_id")["length"].sum()[0] == 2 * tokens
    assert pieces["length"].sum() == sum(p * 3 for p in pieces.groupby("doc_id")["doc_tokens"].first())


def test_packing_keeps_the_mixture_in_every_window(spark):
    docs = _docs(spark, [_prose(i, 200) for i in range(150)]).withColumn(
        "source", F.when(F.col("doc_id") < 50, "a").otherwise("b"))
    pieces = packing.packed(docs, packet_tokens=64).toPandas()
    share = pieces[pieces["source"] == "a"].groupby("sequence_id")["length"].sum() / 2048
    assert share.iloc[:-1].between(share.mean() - 0.08, share.mean() + 0.08).all()


def test_contamination_matches_a_plain_search(spark, odd):
    passage = _prose(5, 40)
    texts = [*ODD, f"before {passage.upper()} after", " ".join(passage.split()[:12]), "One, more",
             " ".join(passage.split()[5:18]) + " " + " ".join(passage.split()[6:19])]
    items = {1: passage, 2: "one", 3: None, 4: "", 10: passage}
    found = decontamination.contaminated(
        _docs(spark, texts), spark.createDataFrame(list(items.items()), "item_id long, text string"))
    small = str.maketrans(decontamination.CAPITALS, decontamination.SMALL)

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(small))

    for r in found.collect():
        own, hit, ids = words(texts[r.doc_id]), set(), set()
        for item, text in items.items():
            all_words = words(text)
            n = min(13, len(all_words))
            for i in range(len(all_words) - n + 1 if n else 0):
                for j in range(len(own) - n + 1):
                    if own[j:j + n] == all_words[i:i + n]:
                        hit |= set(range(j, j + n))
                        ids.add(str(item))
        assert (r.n_words, r.n_hit, r["items"]) == (len(own), len(hit), sorted(ids))


def test_urls_follow_rules_then_the_list(spark):
    pages = spark.createDataFrame(list(enumerate([
        "http://WWW.Spam.net/a/?q=1", "https://spam.net/a#top", "https://spam.net/ab", None, "nothing",
        "http://x.org/es/1", "http://x.org/de/1", "http://x.org?es", "http://notx.org/es/1"])),
        "page_id long, url string")
    listed = spark.createDataFrame([("http://spam.net/a",), (None,), ("",)], "url string")
    rules = [url_filter.Rule("org", "/", "allow"), url_filter.Rule("x.org", "/es/", "block")]
    got = [(r.verdict, r.rule) for r in
           url_filter.judged(pages, listed, rules).orderBy("page_id").collect()]
    assert got == [("block", None), ("block", None), ("allow", None), ("allow", None),
                   ("allow", None), ("block", "x.org/es/"), ("allow", "org/"), ("allow", None),
                   ("allow", "org/")]


def test_repeated_passages_go_and_can_be_restored(spark):
    passage = _prose(7, 60)
    texts = [*ODD, f"Only here. {passage}", f"{_prose(8, 30)}\n{passage}\nThe end.", passage, "one"]
    for r in substring_dedup.without_repeats(_docs(spark, texts)).collect():
        whole, cut, at = texts[r.doc_id], "", 0
        for span in r.removed:
            cut += whole[at:span["start"]]
            at = span["stop"]
        assert r.text == (None if whole is None else cut + whole[at:])
        assert (passage in (r.text or "")) == (r.doc_id == len(ODD))
        if r.doc_id not in (len(ODD) + 1, len(ODD) + 2):
            assert not r.removed


def test_passages_that_begin_and_end_within_sentences_go(spark):
    passage = " ".join(_prose(30, 60).replace(".", "").split())
    texts = [f"It starts {passage} and ends.", f"Another {passage.upper()} follows, says the text.",
             f"{_prose(31, 15)} {' '.join(passage.split()[20:45])} more", " ".join(passage.split()[:24])]
    got = {r.doc_id: r.text for r in substring_dedup.without_repeats(_docs(spark, texts)).collect()}
    assert got == {0: texts[0], 1: "Another follows, says the text.", 2: f"{_prose(31, 15)} more",
                   3: texts[3]}


def test_one_more_shard_only_takes_rows_in(spark):
    rows = spark.range(4000).withColumnRenamed("id", "doc_id").withColumn("slot", F.lit("x"))
    old = sharding.placed(rows, "doc_id", sharding.balanced_tree(8), buckets=16).toPandas()
    new = sharding.placed(rows, "doc_id", sharding.balanced_tree(9)).toPandas()
    both = old.merge(new, on="doc_id")
    moved = both[both["shard_x"] != both["shard_y"]]
    assert set(moved["shard_y"]) == {8} and 300 < len(moved) < 600
    for _, shard in old.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard))) and 400 < len(shard) < 600


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_DOCS", 8)  # so that one cluster takes several tiles
    texts = [*ODD, "", "one", "ONE"]
    for seed in range(4):
        words = _prose(20 + seed, 120).split()
        for copy in range(12):
            draw = random.Random(copy)
            changed = list(words)
            for i in draw.sample(range(120), copy // 3):
                changed[i] = f"new{copy}"
            texts.append(" ".join(changed))
    sets = []
    for t in texts:
        words = (t or "").lower().split()
        n = min(5, len(words))
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set())
    links, group = Counter(), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links.update((a, b))
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    for r in ngram_join.near_duplicates(_docs(spark, texts), recall=0.99999).collect():
        assert (r.class_id, r.n_links) == (group[r.doc_id], links[r.doc_id])


def test_of_repeated_rows_one_stays(spark):
    docs = _docs(spark, [_prose(1, 60), _prose(2, 60), _prose(1, 60)])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs.union(docs), "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1]


def test_large_ids_survive_beside_a_null_one(spark):
    ids = [None, 2 ** 60 + 1, 2 ** 60 + 2]
    docs = spark.createDataFrame([(i, "two words", "s") for i in ids],
                                 "doc_id long, text string, source string").coalesce(1)
    for found in (packing.packed(docs), ngram_join.near_duplicates(docs)):
        assert {r.doc_id for r in found.collect()} == set(ids)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (500, 500)]
    got = {r.node: r.root for r in graph.components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100), 500: 500}


def test_quality_model_learns_pairs_of_features():
    x = np.random.default_rng(0).random((3000, 4))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality_classifier.fit(x[:2000], y[:2000])
    assert ((model.score(x[2000:]) > 0.5) == (y[2000:] > 0.5)).mean() > 0.9


def test_languages_of_held_out_texts(spark):
    texts = [_prose(i, 40, "abcdeé" if i % 2 else "vwxyzo") for i in range(200)]
    docs = _docs(spark, [*texts, "123", None]).withColumn(
        "lang", F.when(F.col("doc_id") % 2 == 1, "one").otherwise("two"))
    found = language_id.identified(docs, docs.filter("doc_id < 100")).collect()
    assert all(r.lang_pred == ("one" if r.doc_id % 2 else "two") for r in found if r.doc_id < 200)
    assert [(r.lang_pred, r.score) for r in found if r.doc_id >= 200] == [("und", 0.0)] * 2


def test_severity_rises_with_insults(spark):
    """The insult is a made-up word that only texts marked toxic hold."""
    texts = [_prose(i, 60) + " zork" * (i % 4) for i in range(400)] + [None, ""]
    docs = _docs(spark, texts)
    known = docs.filter("doc_id < 300").withColumn("toxic", (F.col("doc_id") % 4 > 0).cast("int"))
    got = toxicity.graded(docs, known).toPandas().set_index("doc_id")
    new = got.loc[300:399]
    assert (new["toxic"] == (new.index % 4 > 0)).all()
    assert new["severity"][new.index % 4 == 3].min() > new["severity"][new.index % 4 == 1].max()
    assert got.loc[400:, "severity"].notna().all()


def test_a_text_posted_many_times_hides_no_insults(spark):
    """The insults are made-up words; a third of the labelled texts are copies of one, half of them edited."""
    posted = _prose(50, 244, "mnopqrst").split()
    texts = [_prose(i, 60) + f" zork{'abcdefghij'[i // 2 % 10]}x" * (i % 2) for i in range(1000)]
    for i in range(400):
        copy = list(posted)
        copy[i % 244] = "edited" if i % 2 else copy[i % 244]
        texts.append(" ".join(copy))
    docs = _docs(spark, texts)
    known = docs.filter("doc_id < 800 or doc_id >= 1000") \
        .withColumn("toxic", F.when(F.col("doc_id") < 1000, F.col("doc_id") % 2).otherwise(1))
    got = toxicity.graded(docs, known).filter("doc_id between 800 and 999").toPandas()
    assert (got["toxic"] == (got["doc_id"] % 2 == 1)).all()


def test_labels_are_matched_without_shuffling_texts(spark, tmp_path, monkeypatch, capsys):
    """The texts and labels are made up; one document is there twice and two share a text."""
    texts = [_prose(i, 60) + " zork" * (i % 2) for i in range(80)] + [_prose(3, 60) + " zork", None]
    docs = _docs(spark, texts)
    docs.union(docs.filter("doc_id = 7")).write.parquet(f"{tmp_path}/documents.parquet")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    plans, write = {}, toxicity.staged

    def noted(df, name):
        capsys.readouterr()
        df.explain("formatted")
        plans[name] = capsys.readouterr().out
        return write(df, name)

    monkeypatch.setattr(toxicity, "staged", noted)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the labels were many
    try:
        got = jobs.toxic_documents(spark, str(tmp_path)).toPandas()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sorted(got["doc_id"]) == sorted([*range(82), 7])
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plans["labelled-texts"])
    assert shuffled and not any("text#" in columns for columns in shuffled)


def test_rows_that_share_an_id_or_lack_one_are_documents_of_their_own(spark):
    passage, other = _prose(1, 60), _prose(2, 60, "ijklmnop")
    rows = [(1, passage), (2, passage), (2, other), (None, f"{other} {passage}"), (None, passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 9, r.text.strip()) for r in substring_dedup.without_repeats(docs).collect())
    assert got == [(1, passage), (2, ""), (2, other), (9, ""), (9, "")]
    items = spark.createDataFrame([(7, other)], "item_id long, text string")
    found = decontamination.contaminated(docs, items).collect()
    assert sorted((r.doc_id or 9, r.n_hit) for r in found) == [(1, 0), (2, 0), (2, 60), (9, 0), (9, 60)]


def test_unlike_rows_with_one_id_are_no_near_duplicates(spark):
    first, other = _prose(1, 60), _prose(2, 60)
    rows = [(1, f"{first} more"), (2, first), (2, other), (None, other), (None, _prose(3, 60))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id, r.class_id, r.n_links) for r in ngram_join.near_duplicates(docs).collect()]
    assert Counter(got) == Counter([(1, 1, 1), (2, 1, 1), (2, 2, 1), (None, 2, 1), (None, None, 0)])


def test_a_long_chain_is_compared_link_by_link(spark, monkeypatch):
    """Each text is like the next ones only; all together they are one cluster."""
    monkeypatch.setattr(ngram_join, "BLOCK_DOCS", 16)
    words = _prose(1, 1200).split()
    texts = [" ".join(words[4 * i:4 * i + 100]) for i in range(250)]
    grams = [{tuple(t.split()[i:i + 5]) for i in range(96)} for t in texts]
    links = Counter(x for a, b in combinations(range(250), 2) if b - a < 10
                    and len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b]) for x in (a, b))
    got = ngram_join.near_duplicates(_docs(spark, texts), recall=0.99999).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in got} == {i: (0, links[i]) for i in range(250)}


def test_all_that_is_cut_occurs_earlier_and_no_long_repeat_stays(spark):
    """Texts made of shared passages, cut off anywhere, some with a word changed."""
    draw = random.Random(4)
    passages = [_prose(60 + i, 120).split() for i in range(5)] + [["same"] * 200]
    texts = []
    for i in range(60):
        words = _prose(100 + i, draw.randint(0, 40), "ijklmnop").split()
        for _ in range(draw.randint(0, 3)):
            start = draw.randint(0, 60)
            part = draw.choice(passages)[start:start + draw.randint(10, 60)]
            if draw.random() < 0.3:
                part[len(part) // 2] = f"changed{i}"
            words += part + _prose(200 + i, draw.randint(1, 20), "qrstuvwx").split()
        texts.append(" ".join(words))
    got = {r.doc_id: r for r in substring_dedup.without_repeats(_docs(spark, texts)).collect()}
    assert sum(len(r.removed) for r in got.values()) > 20  # so that the rest has something to look at
    seen = {n: set() for n in (5, 51)}
    for i, text in enumerate(texts):
        words, own = text.split(), set()
        for span in got[i].removed:
            a, b = len(text[:span["start"]].split()), len(text[:span["stop"]].split())
            assert b - a >= 25
            for k in range(a, b):  # each word, in a run of five that was there before
                assert any(tuple(words[j:j + 5]) in seen[5] or
                           tuple(words[j:j + 5]) in {tuple(words[x:x + 5]) for x in range(j)}
                           for j in range(max(0, k - 4), min(k, len(words) - 5) + 1)), (i, k)
        kept = got[i].text.split()
        assert not any(tuple(kept[j:j + 51]) in seen[51] for j in range(len(kept) - 50))
        for n, runs in seen.items():
            runs |= {tuple(words[j:j + n]) for j in range(len(words) - n + 1)}
