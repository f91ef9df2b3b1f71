"""Blocking listed URLs: a blocked Bloom filter in front of an exact join.

The filter holds the canonical form of every listed URL. Each URL sets eight
bits inside one 512-bit block, so a test touches one cache line. Its size is
fixed beforehand: a longer list only lets more URLs through to the exact hash
join, which removes every false positive.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payflux.llm.staging import staged

#: 512-bit blocks in the filter: 2 MB, for about 1.6 million URLs at 10 bits each.
BLOCKS = 1 << 15


class Rule(NamedTuple):
    """Decides URLs on ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


def host(url: Column) -> Column:
    """What stands between ``://`` and the path, with A-Z in lower case; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                      F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to a query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(host: Column, path: Column) -> Column:
    """One form for the spellings of a page's address: no ``www.``, no slash at the end."""
    return F.concat(F.regexp_replace(host, r"^www\.", ""), F.regexp_replace(path, "/+$", ""))


def _bits(key: str) -> list[Column]:
    """Block and the eight places in it that a canonical URL sets."""
    h, g = F.xxhash64(F.lit(1), key), F.xxhash64(F.lit(2), key)
    places = [F.shiftrightunsigned(g, 7 * i).bitwiseAND(511) for i in range(8)]
    return [F.pmod(h, F.lit(BLOCKS)).cast("int").alias("block"),
            F.array(*places).cast("array<int>").alias("places")]


def bloom_filter(urls: DataFrame, key: str) -> np.ndarray:
    """The filter as one row of 64 bytes per block. At most ``BLOCKS`` rows reach the driver."""
    bits = urls.select(*_bits(key)).select("block", F.explode("places").alias("place"))
    words = bits.groupBy("block").agg(*[
        F.expr(f"bit_or(if(place div 64 = {w}, shiftleft(1L, place % 64), 0L)) as w{w}")
        for w in range(8)])
    table = np.zeros((BLOCKS, 8), np.uint64)
    found = words.toPandas()
    if len(found):
        table[found["block"]] = found[[f"w{w}" for w in range(8)]].to_numpy(np.int64).view(np.uint64)
    return table


def _rule_of(rules: Sequence[Rule]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct; null if none does."""
    out = F.lit(None).cast("struct<rule: string, verdict: string>")
    for r in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) \
            & F.col("path").startswith(r.path)
        out = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"),
                                    F.lit(r.verdict).alias("verdict"))).otherwise(out)
    return out


def judged(pages: DataFrame, listed: DataFrame, rules: Sequence[Rule] = ()) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page's ``url``.

    The longest fitting rule decides. Without one, a page is blocked if its
    canonical URL is that of a URL in ``listed``, else allowed. A null URL, or
    one without ``://``, has an empty host and path, fits no rule and is never
    listed. Repeated pages each get a row; null and repeated listed URLs do
    no harm.
    """
    keys = staged(listed.select(canonical(host(F.col("url")), path(F.col("url"))).alias("listed"))
                  .filter("listed != ''").distinct(), "listed")
    table = pages.sparkSession.sparkContext.broadcast(bloom_filter(keys, "listed"))

    @F.pandas_udf("boolean")
    def possible(block: pd.Series, places: pd.Series) -> pd.Series:
        if not len(block):
            return pd.Series([], dtype=bool)
        at = np.stack(places.to_numpy())
        words = table.value[block.to_numpy()[:, None], at // 64]
        return pd.Series(((words >> (at % 64).astype(np.uint64)) & np.uint64(1)).all(axis=1))

    rows = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    rows = rows.select("*", canonical(F.col("host"), F.col("path")).alias("url"),
                       _rule_of(rules).alias("by"))
    rows = staged(rows.select("*", *_bits("url")).withColumn("possible", possible("block", "places"))
                  .drop("block", "places"), "filtered")
    hits = rows.filter("possible").join(keys, F.col("url") == F.col("listed"), "left")
    clear = rows.filter(~F.col("possible")).withColumn("listed", F.lit(None).cast("string"))
    return hits.unionByName(clear).select(
        "page_id", "host", "path", F.col("by.rule").alias("rule"),
        F.coalesce("by.verdict", F.when(F.col("listed").isNotNull(), "block").otherwise("allow"))
        .alias("verdict"))
