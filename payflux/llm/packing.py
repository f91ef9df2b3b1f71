"""Packing tokenised documents into training sequences with a steady mixture.

Every source is a queue of packets (pieces of at most ``packet_tokens``
tokens). Deficit round-robin grants each queue its share of one window per
round; a queue sends packets as long as its grants so far cover them, and
what is left over is carried to the next round. Which round a packet leaves
in follows from the running total of its queue alone, so no scheduler has to
walk through the corpus: deficits carry over windows and partitions exactly.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator, Mapping
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payflux.llm.staging import map_texts, staged, with_total_before
from payflux.llm.tokens import span_hashes

#: Ends every document.
END_ID = 1

#: Kinds of bytes: white space, ASCII letters, digits, other ASCII characters, apostrophe, beyond ASCII.
_SPACE, _LETTER, _DIGIT, _OTHER, _QUOTE, _BEYOND = range(6)
_KIND = np.array([_SPACE if b in b"\t\n\v\f\r " else _QUOTE if b == 39 else _BEYOND if b > 127 else
                  _LETTER if chr(b).isalpha() else _DIGIT if chr(b).isdigit() else _OTHER
                  for b in range(256)], np.uint8)
#: Between which kinds a text may be cut without a change to its tokens. An apostrophe belongs to
#: what follows, and characters beyond ASCII may combine with both neighbours.
_CUT = np.array([[(a == _SPACE) != (b == _SPACE) or (
    a in (_LETTER, _DIGIT, _OTHER) and b in (_LETTER, _DIGIT, _OTHER, _QUOTE)
    and (a != b or a == _DIGIT) and (a, b) != (_OTHER, _QUOTE)) for b in range(6)] for a in range(6)])
#: The same where only white space separates.
_CUT_AT_SPACE = np.array([[(a == _SPACE) != (b == _SPACE) for b in range(6)] for a in range(6)])

#: The model's sign for each byte: itself if it is printable in Latin-1, else the next one from U+0100 on.
_PLAIN = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_SIGNS = {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in _PLAIN)}


def _prepared(word: str) -> str | None:
    """A word as the model takes it, if it has only Latin letters without special rules."""
    if word.isascii():
        return word.lower() if word.isalpha() else None
    if word.isalpha() and max(word) < "\u0180" and "\u0130" not in word:
        return word.lower().encode().decode("latin-1").translate(_SIGNS)
    return None
#: Slots of the word cache (a power of two), and words after which it starts anew.
SLOTS, CACHE_WORDS = 1 << 22, 2_000_000
#: Texts are worked off in batches of about so many bytes.
BATCH_BYTES = 1 << 20

#: Packets that are put in order together.
PACKETS = 200_000

_TOKENS = "row long, source string, n_tokens long, ids binary"


class WordTokenizer:
    """Token ids of texts, for tokenizers that ignore case and have no tokens for white space.

    Texts are cut into words where the tokenizer separates them in any case.
    Their ids are cached and looked up for a whole batch of texts at once, so
    only words that are new are tokenised. A word is known by a 64-bit hash and
    its length.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._clear()

    def _clear(self) -> None:
        self.hashes, self.entries = np.zeros(SLOTS, np.uint64), np.full(SLOTS, -1, np.int32)
        self.size = np.empty(CACHE_WORDS, np.int64)  # length of a word in bytes
        self.start, self.count = np.empty(CACHE_WORDS, np.int64), np.empty(CACHE_WORDS, np.int64)
        self.ids, self.used, self.words = np.empty(8 * CACHE_WORDS, np.uint32), 0, 0

    def _ids_of(self, words: list[str]) -> list[list[int]]:
        """Ids of each word; most go straight to the model."""
        return [[t.id for t in self.model.tokenize(p)] if p is not None
                else self.tokenizer.encode(w, add_special_tokens=False).ids
                for w, p in zip(words, map(_prepared, words))]

    def _learn(self, hashes: np.ndarray, sizes: np.ndarray, words: list[str]) -> np.ndarray:
        """Enter new words into the cache; returns their entries."""
        found = self._ids_of(words)
        counts = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.uint32, int(counts.sum()))
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate((self.ids[:self.used], np.empty(len(ids) + len(self.ids), np.uint32)))
        new = np.arange(self.words, self.words + len(words))
        if new[-1] >= len(self.size):
            more = np.empty(len(words) + len(self.size), np.int64)
            self.size, self.start, self.count = (np.concatenate((x, more)) for x in (self.size, self.start, self.count))
        self.size[new], self.count[new] = sizes, counts
        self.start[new] = self.used + np.cumsum(counts) - counts
        self.ids[self.used:self.used + len(ids)] = ids
        self.used, self.words = self.used + len(ids), self.words + len(words)
        slots = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
        self.hashes[slots], self.entries[slots] = hashes, new
        # Of words that share a slot, one stays; its hash must be that of its entry.
        self.hashes[slots] = hashes[self.entries[slots] - new[0]]
        return new

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        raw = [t.encode() for t in texts]
        joined = b" ".join(raw)
        lower = joined.lower()
        cut = _CUT
        if any(token in lower for token in self.special):  # may cross the cuts, and case counts
            cut = _CUT_AT_SPACE
        else:
            joined = lower
        data = np.frombuffer(joined, np.uint8)
        kinds = _KIND[data]
        inner = np.flatnonzero(cut.ravel().take(6 * kinds[:-1] + kinds[1:]))
        edges = np.concatenate(([0], inner + 1, [len(data)]))
        filled = kinds[edges[:-1][:len(data)]] != _SPACE
        starts, ends = edges[:-1][:len(data)][filled], edges[1:][:len(data)][filled]
        ends_of_texts = np.cumsum([len(r) + 1 for r in raw])
        until = np.searchsorted(starts, ends_of_texts)
        if not len(starts):
            return [np.empty(0, np.uint32)] * len(texts)
        if self.words > CACHE_WORDS:
            self._clear()
        hashes, sizes = span_hashes(data, starts, ends), ends - starts
        slots = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
        entry = self.entries[slots].astype(np.int64)
        known = (entry >= 0) & (self.hashes[slots] == hashes)
        known[known] = self.size[entry[known]] == sizes[known]
        lost = np.flatnonzero(~known)
        if len(lost):
            _, first, which = np.unique(hashes[lost], return_index=True, return_inverse=True)
            new = lost[first]
            words = [joined[a:b].decode() for a, b in zip(starts[new].tolist(), ends[new].tolist())]
            entry[lost] = self._learn(hashes[new], sizes[new], words)[which]
        counts = self.count[entry]
        total = np.concatenate(([0], np.cumsum(counts)))
        places = np.arange(total[-1]) + np.repeat(self.start[entry] - total[:-1], counts)
        return np.split(self.ids[places], total[until[:-1]])


def _batches(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``BATCH_BYTES`` each."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= BATCH_BYTES:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


_loaded: dict[str, WordTokenizer] = {}


def _tokenized(path: str) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if path not in _loaded:
            _loaded[path] = WordTokenizer(path)
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            for start, stop in _batches(texts):
                rows = batch.iloc[start:stop]
                ids = [np.append(x, np.uint32(END_ID)) for x in _loaded[path].encode(texts[start:stop])]
                yield pd.DataFrame({"row": rows["row"], "doc_id": rows["doc_id"], "source": rows["source"],
                                    "n_tokens": [len(x) for x in ids], "ids": [x.astype("<u4").tobytes() for x in ids]})
    return run


def packed(docs: DataFrame, tokenizer: str | None = None, window: int = 2048, packet_tokens: int = 256,
           mixture: Mapping[str, float] | None = None) -> DataFrame:
    """Pieces of all documents, laid into sequences of ``window`` tokens.

    ``docs`` has ``doc_id``, ``text`` and ``source`` (null: a source of its
    own); ``tokenizer`` is a tokenizer file that every machine can read, by
    default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``. Each row is a piece:
    ``start`` and ``length`` in its document's ids, ``sequence_id`` and
    ``offset`` where it lies, its ``ids`` (little-endian, 32 bits each), and
    the document's length ``doc_tokens``. All sequences but the last are full.
    Null and empty texts have only the end id. Repeated rows, and rows with a
    null id, are each packed.

    ``mixture`` gives sources their share of every window's tokens; the others
    have the share that they have of all tokens. Shares count relative to each
    other. Once a source has nothing left, the others fill the windows.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Rows are numbered once, in the written table, so ids need not be unique.
    tokens = staged(map_texts(docs, _tokenized(path), _TOKENS,
                              F.monotonically_increasing_id().alias("row"),
                              F.col("source").cast("string").alias("source")), "tokens")
    lengths = tokens.select("row", "source", "n_tokens")
    shares = lengths.groupBy(F.col("source").alias("of")).agg(F.sum("n_tokens").alias("queued"))
    total = shares.agg(F.sum("queued")).first()[0] or 0
    wanted = F.create_map(*[F.lit(x) for item in (mixture or {}).items() for x in item]).cast("map<string,double>")
    share = F.coalesce(F.get(F.map_values(F.map_filter(wanted, lambda k, v: k == F.col("of"))), F.lit(0)),
                       F.col("queued") / max(1, total))
    shares = staged(shares.withColumn("share", share), "shares")
    whole = shares.agg(F.sum("share")).first()[0] or 1
    grants = staged(shares.withColumn("grant", F.col("share") * (window / whole)), "grants")
    rounds = grants.agg(F.max(F.ceil(F.col("queued") / F.col("grant")))).first()[0] or 1
    # So that a bucket of packets is sorted in one task at any size.
    buckets = max(1024, math.ceil(total / packet_tokens / PACKETS))

    queued = with_total_before(
        lengths, ["source"], F.pmod(F.xxhash64("row"), F.lit(buckets)), ["row"],
        F.col("n_tokens"), "before")
    packets = queued.join(grants, F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_tokens") - 1,
                                      F.lit(packet_tokens).cast("long"))))
    packets = packets.withColumn(
        "length", F.least(F.lit(packet_tokens), F.col("n_tokens") - F.col("start"))) \
        .withColumn("sent", F.col("before") + F.col("start") + F.col("length"))
    packets = packets.withColumn("round", F.ceil(F.col("sent") / F.col("grant"))) \
        .select("row", "source", "start", "length", "sent", "round")

    laid = with_total_before(packets, [], F.floor(F.col("round") * buckets / (rounds + 1)),
                             ["round", "source", "sent"], F.col("length"), "at")
    # A packet that crosses the end of a sequence is cut there.
    room = F.lit(window) - F.col("at") % window
    first = F.struct(F.lit(0).cast("long").alias("skip"), F.least("length", room).alias("length"))
    rest = F.struct(room.alias("skip"), (F.col("length") - room).alias("length"))
    pieces = laid.select("row", "start", "at", F.explode(
        F.when(F.col("length") > room, F.array(first, rest)).otherwise(F.array(first))).alias("p"))
    pieces = pieces.select(
        F.col("row").alias("of"), (F.col("start") + F.col("p.skip")).alias("start"),
        F.col("p.length").alias("length"), (F.col("at") + F.col("p.skip")).alias("at"))
    cut = F.expr("substring(ids, cast(4 * start + 1 as int), cast(4 * length as int))")
    return pieces.join(tokens, F.col("of") == F.col("row")).select(
        "doc_id", "source", "start", "length", F.floor(F.col("at") / window).alias("sequence_id"),
        (F.col("at") % window).alias("offset"), F.col("n_tokens").alias("doc_tokens"),
        cut.alias("ids"))
