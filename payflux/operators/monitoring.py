"""Monitoring: the sync's run log, alert replays and the query log.

Alert replays work on time grids (one row per minute or hour of the span
being checked), never on raw rows: a raw row only contributes to the grid
cells it touches, and the windows that find runs of consecutive cells scan
a table whose size is set by the time span, not by the data volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payflux.functions.numeric import micros_to_seconds, round_ratio

FAILED_QUERY_TYPES = ("ExceptionWhileProcessing", "ExceptionBeforeStart")


def sync_health(runs: DataFrame) -> DataFrame:
    """Per pipeline: runs, errors, latest status and lag, last success, rows."""
    latest = F.max_by(F.struct("status", "lag_seconds"),
                      F.struct("started_at", "finished_at", "run_id"))
    agg = runs.groupBy("pipeline").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "error").alias("error_runs"),
        F.max("started_at").alias("last_started_at"),
        latest.alias("_last"),
        F.max(F.when(F.col("status") == "ok", F.col("finished_at"))).alias("last_success_at"),
        F.sum("rows_written").cast("bigint").alias("rows_written_total"))
    return agg.select("pipeline", "runs", "error_runs", "last_started_at",
                      F.col("_last.status").alias("last_status"),
                      F.col("_last.lag_seconds").alias("last_lag_s"),
                      "last_success_at", "rows_written_total").orderBy("pipeline")


def last_runs(runs: DataFrame, limit: int = 20) -> DataFrame:
    """The latest ``limit`` runs across pipelines."""
    return runs.orderBy(F.col("started_at").desc(), F.col("run_id").desc()).limit(limit)


def sync_lag_series(runs: DataFrame, lo=None, hi=None) -> DataFrame:
    """Per (pipeline, minute of finish): runs, max lag, rows and errors."""
    if lo is not None:
        runs = runs.filter(F.col("finished_at") >= F.lit(lo))
    if hi is not None:
        runs = runs.filter(F.col("finished_at") < F.lit(hi))
    return (runs.groupBy("pipeline", F.date_trunc("minute", "finished_at").alias("minute"))
            .agg(F.count(F.lit(1)).alias("runs"), F.max("lag_seconds").alias("max_lag_s"),
                 F.sum("rows_read").cast("bigint").alias("rows_read"),
                 F.sum("rows_written").cast("bigint").alias("rows_written"),
                 F.count_if(F.col("status") == "error").alias("error_runs"))
            .orderBy("pipeline", "minute"))


def lag_alert(runs: DataFrame, threshold: float = 300.0, lookback_minutes: int = 60,
              hold_minutes: int = 5) -> DataFrame:
    """Replay of "max lag over the past hour above threshold for 5 minutes".

    A minute tick ``t`` is high when some run finished in ``(t - lookback, t]``
    with lag above the threshold, so only such runs are expanded, each into
    the ``lookback`` ticks it covers. Consecutive high ticks form episodes
    (tick minus row number is constant along a run of ticks); an episode
    fires when it lasts ``hold`` minutes past its first tick.
    """
    newest = runs.agg(F.max("finished_at")).first()[0]
    last_tick = (newest.replace(second=0, microsecond=0)
                 + dt.timedelta(minutes=lookback_minutes)) if newest else None
    hot = runs.filter(F.col("lag_seconds") > F.lit(threshold)).select("finished_at",
                                                                       "lag_seconds")
    first = F.date_trunc("minute", "finished_at")
    first = F.when(first < F.col("finished_at"), first + F.expr("INTERVAL 1 MINUTE")) \
        .otherwise(first)
    ticks = hot.select(F.explode(F.sequence(
        first, F.col("finished_at") + F.make_dt_interval(mins=F.lit(lookback_minutes))
        - F.expr("INTERVAL 1 MICROSECOND"), F.expr("INTERVAL 1 MINUTE"))).alias("tick"),
        "lag_seconds")
    high = ticks.groupBy("tick").agg(F.max("lag_seconds").alias("value"))
    return alert_episodes(high, last_tick, hold_minutes)


def alert_episodes(high: DataFrame, last_tick: dt.datetime | None, hold_minutes: int) -> DataFrame:
    """Episodes of consecutive ``high`` minutes (``tick``, ``value``) that last long enough.

    One that reaches ``last_tick`` is not resolved yet.
    """
    w = Window.orderBy("tick")
    high = high.withColumn("_island", F.unix_seconds("tick") / 60 - F.row_number().over(w))
    ep = high.groupBy("_island").agg(F.min("tick").alias("pending_since"),
                                     F.max("tick").alias("_end"),
                                     F.max("value").alias("peak_lag_s"))
    ep = ep.filter(F.col("_end") >= F.col("pending_since")
                   + F.make_dt_interval(mins=F.lit(hold_minutes)))
    return ep.select(
        "pending_since",
        (F.col("pending_since") + F.make_dt_interval(mins=F.lit(hold_minutes))).alias("fired_at"),
        F.when(F.col("_end") < F.lit(last_tick),
               F.col("_end") + F.expr("INTERVAL 1 MINUTE")).alias("resolved_at"),
        F.col("peak_lag_s").cast("double").alias("peak_lag_s")).orderBy("pending_since")


def zero_volume_alert(ledger: DataFrame, minutes: int = 10, from_hour: int = 0,
                      to_hour: int = 24) -> DataFrame:
    """Stretches of more than ``minutes`` empty minutes inside business hours.

    The ledger is reduced to its occupied minutes (one row per minute with
    any transaction); the gaps between consecutive occupied minutes are the
    empty stretches, which are then cut at the end of each day's business
    hours.
    """
    occupied = ledger.select(F.date_trunc("minute", "created_at").alias("m")).distinct()
    w = Window.orderBy("m")
    gaps = occupied.withColumn("_prev", F.lag("m").over(w)).filter(
        F.col("_prev").isNotNull()
        & (F.col("m") > F.col("_prev") + F.expr("INTERVAL 1 MINUTE")))
    gaps = gaps.select((F.col("_prev") + F.expr("INTERVAL 1 MINUTE")).alias("_a"),
                       F.col("m").alias("_b"))  # empty minutes are [_a, _b)
    if from_hour <= 0 and to_hour >= 24:
        runs = gaps.select(F.col("_a").alias("start"), F.col("_b").alias("end"))
    else:
        days = gaps.select("_a", "_b", F.explode(F.sequence(
            F.to_date("_a"), F.to_date(F.col("_b") - F.expr("INTERVAL 1 MICROSECOND")))
        ).alias("_d"))
        day0 = F.to_timestamp(F.col("_d"))
        ws = day0 + F.make_dt_interval(hours=F.lit(from_hour))
        we = day0 + F.make_dt_interval(hours=F.lit(to_hour))
        runs = days.select(F.greatest("_a", ws).alias("start"), F.least("_b", we).alias("end"))
    length = ((F.unix_seconds("end") - F.unix_seconds("start")) / 60).cast("bigint")
    return (runs.withColumn("empty_minutes", length)
            .filter(F.col("empty_minutes") > minutes)
            .orderBy("start").select("start", "end", "empty_minutes"))


def failure_rate_anomaly(ledger: DataFrame, n_sigma: float = 3.0,
                         baseline_hours: int = 24) -> DataFrame:
    """Hours whose failed share exceeds the preceding baseline by N sigma."""
    hourly = ledger.groupBy(F.date_trunc("hour", "created_at").alias("bucket")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == "failed").alias("failed"))
    hourly = hourly.withColumn("share", F.col("failed") / F.col("total")) \
        .withColumn("_h", (F.unix_seconds("bucket") / 3600).cast("long"))
    w = Window.orderBy("_h").rangeBetween(-baseline_hours, -1)
    hourly = (hourly.withColumn("baseline_mean", F.avg("share").over(w))
              .withColumn("baseline_stddev", F.stddev_samp("share").over(w))
              .withColumn("_n", F.count("share").over(w)))
    return (hourly.filter((F.col("_n") >= 2) & (F.col("share") > F.col("baseline_mean")
                                                + F.lit(n_sigma) * F.col("baseline_stddev")))
            .select("bucket", "total", "failed", F.col("share").cast("double"),
                    "baseline_mean", "baseline_stddev").orderBy("bucket"))


def query_minute_load(qlog: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Mean finished-query duration and inserted rows per minute, last hour."""
    rows = qlog.filter((F.col("type") == "QueryFinish")
                       & (F.col("event_time") > F.lit(as_of - dt.timedelta(hours=1)))
                       & (F.col("event_time") <= F.lit(as_of)))
    agg = rows.groupBy(F.date_trunc("minute", "event_time").alias("minute")).agg(
        F.sum("query_duration_ms").alias("_sum"), F.count(F.lit(1)).alias("_n"),
        F.sum(F.when(F.col("query_kind") == "Insert", F.col("written_rows"))).alias("_ins"))
    return agg.select("minute",
                      round_ratio(F.col("_sum"), F.col("_n"), 1, "half_even")
                      .cast("decimal(20,1)").alias("avg_ms"),
                      F.coalesce("_ins", F.lit(0)).cast("bigint").alias("inserted_rows")
                      ).orderBy("minute")


def normalized_statement(col: str = "query"):
    """Query text trimmed of outer white space, inner runs made one space."""
    return F.regexp_replace(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""), r"\s+", " ")


def slowest_queries(qlog: DataFrame, limit: int = 15) -> DataFrame:
    """Statements with the highest mean duration among finished queries."""
    rows = qlog.filter(F.col("type") == "QueryFinish").select(
        normalized_statement().alias("statement"), "query_duration_ms")
    agg = rows.groupBy("statement").agg(F.count(F.lit(1)).alias("calls"),
                                        F.sum("query_duration_ms").alias("total_ms"))
    out = agg.select("statement", F.substring("statement", 1, 80).alias("query"), "calls",
                     round_ratio(F.col("total_ms"), F.col("calls"), 2, "half_up")
                     .cast("decimal(20,2)").alias("mean_ms"),
                     F.col("total_ms").cast("bigint").alias("total_ms"))
    exact = F.col("total_ms").cast("decimal(20,0)") / F.col("calls").cast("decimal(12,0)")
    return out.orderBy(exact.desc(), "statement").limit(limit)


def dead_letter_report(letters: DataFrame) -> DataFrame:
    """Dead letters per UTC day and rule, replays of the same payload counted once."""
    rule = F.trim(F.substring_index("error", ":", 1))
    return letters.groupBy(F.to_date("failed_at").alias("day"), rule.alias("rule")).agg(
        F.count_distinct("payload").alias("source_rows"), F.count(F.lit(1)).alias("letters"),
        F.max("failed_at").alias("last_failed_at")).orderBy("day", "rule")


def recent_query_failures(qlog: DataFrame, limit: int = 20) -> DataFrame:
    """The latest ``limit`` failed queries with their error text."""
    return (qlog.filter(F.col("type").isin(*FAILED_QUERY_TYPES))
            .select("event_time", "type", "query_kind", "query", "exception")
            .orderBy(F.col("event_time").desc(), "query").limit(limit))


def sync_outages(runs: DataFrame, payments: DataFrame, as_of: dt.datetime, limit_s: float = 300,
                 pipeline: str = "ts_to_ch") -> DataFrame:
    """Stretches of more than ``limit_s`` seconds without a successful run.

    ``payments`` (``id``, ``created_at``, ``amount``) may repeat rows; those
    inside an outage are found by the hours it spans, then counted once.
    """
    runs = runs.filter(F.col("pipeline") == pipeline)
    ends = runs.filter((F.col("status") == "ok") & (F.col("finished_at") <= F.lit(as_of))) \
        .select(F.col("finished_at").alias("down_from")).distinct()
    # One row per run of a single job, so one ordered pass is small.
    ends = ends.withColumn("up_at", F.lead("down_from").over(Window.orderBy("down_from")))
    until = F.coalesce("up_at", F.lit(as_of))
    micros = F.unix_micros(until) - F.unix_micros("down_from")
    outages = ends.select("down_from", "up_at", until.alias("until"),
                          micros_to_seconds(micros).alias("duration_s")) \
        .filter(F.col("duration_s") > F.lit(limit_s))

    def by_hour(extra: str) -> DataFrame:
        hours = F.sequence(F.date_trunc("hour", "down_from"), F.date_trunc("hour", "until"),
                           F.expr("INTERVAL 1 HOUR"))
        return outages.select(F.col("down_from").alias(extra), "until",
                              F.explode(hours).alias("in_hour"))

    errors = runs.filter(F.col("status") == "error").select("finished_at")
    failed = errors.join(by_hour("failed_from"), (F.date_trunc("hour", "finished_at") == F.col("in_hour"))
                         & F.col("finished_at").between(F.col("failed_from"), F.col("until"))) \
        .groupBy("failed_from").agg(F.count(F.lit(1)).alias("failed_runs"))
    missed = payments.join(by_hour("missed_from"), (F.date_trunc("hour", "created_at") == F.col("in_hour"))
                           & (F.col("created_at") >= F.col("missed_from"))
                           & (F.col("created_at") < F.col("until"))) \
        .select("missed_from", "id", "created_at", "amount").distinct() \
        .groupBy("missed_from").agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount"))
    return outages.join(failed, F.col("down_from") == F.col("failed_from"), "left") \
        .join(missed, F.col("down_from") == F.col("missed_from"), "left") \
        .select("down_from", "up_at", "duration_s",
                F.coalesce("failed_runs", F.lit(0)).cast("bigint").alias("failed_runs"),
                F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
                F.coalesce("amount", F.lit(0)).cast("decimal(28,2)").alias("amount")) \
        .orderBy("down_from")


#: Parts of a statement, first match first: quoted text, comments, quoted names, words and all else.
#: Quotes and comments left open run to the end.
_TEXT = r"'[^']*+(?:''[^']*+)*+(?:'|\z)"
_COMMENT = r"--[^\n]*+|/\*(?s:.*?)(?:\*/|\z)"
_NAME = r'"[^"]*+(?:"|\z)|`[^`]*+(?:`|\z)'
_WORD = r"[\p{L}\p{N}_.]++"
_PARTS = f"{_TEXT}|{_COMMENT}|{_NAME}|{_WORD}|(?s:.)"
#: Lists of placeholders, such as the rows of an INSERT.
_LIST = r"\([, ]*+[?.][?., ]*+\)"


def statement_family(query: Column) -> Column:
    """A statement with placeholders for its constants, and without comments and layout."""
    part = F.regexp_extract_all(query, F.lit(_PARTS), F.lit(0))
    plain = F.transform(part, lambda p: F.when(p.startswith("'"), F.lit("?"))
                        .when((F.length(p) > 1) & (p.startswith("--") | p.startswith("/*")), F.lit(" "))
                        .when(p.rlike(r"^[0-9]+(\.[0-9]+)?\z"), F.lit("?")).otherwise(p))
    spaced = F.trim(F.regexp_replace(F.array_join(plain, ""), r"\s+", " "))
    return F.regexp_replace(spaced, rf"{_LIST}(?:[, ]*+{_LIST})*+", "(?)")


def statement_families(log: DataFrame) -> DataFrame:
    """Calls, failures, time and rows written per family of statements.

    Equal statements are counted first, so each text is normalised once.
    """
    sums = ("calls", "failures", "total_ms", "written_rows")
    texts = log.groupBy("query").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(~F.col("type").eqNullSafe("QueryFinish")).alias("failures"),
        F.sum("query_duration_ms").alias("total_ms"), F.sum("written_rows").alias("written_rows"))
    return texts.groupBy(statement_family(F.col("query")).alias("family")) \
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in sums])
