"""Repair jobs for the analytical copy after an outage or rejected rows.

Both append to the copy through the sync's store, so a later sync, report or
repair over the same ``root`` sees what they delivered.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payflux.operators import repair as ops
from payflux.operators.ledger import current_copy, ledger_rows
from payflux.operators.sync import to_versioned
from payflux.plans.common import load
from payflux.plans.loads import store_states
from payflux.plans.sync import SyncStore, append_versions
from payflux.session import new_work_dir, prepare
from payflux.sources.schemas import COPY_KEY
from payflux.sources.writers import write_new


def copy_repair(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Add payments the copy lacks, restate changed ones, and count both per day.

    Below ``root``, ``repairs/<run>`` holds the differences found (``kind``
    ``extra``: keys that only the copy has, which stay) and ``states/<run>``
    the copy's daily states for the repaired days.
    """
    prepare(spark)
    store = SyncStore.for_data_dir(data_dir, root or new_work_dir(spark, "copy_repair"))
    run = uuid.uuid4().hex[:12]
    ledger = ledger_rows(store.source_rows(spark))
    found = write_new(ops.differences(ledger, current_copy(store.target(spark))),
                      store.path(f"repairs/{run}"))
    day = F.to_date("created_at").alias("day")
    append_versions(spark, store, found.filter("kind != 'extra'").drop("kind"), run)

    repaired = found.filter("kind != 'extra'").select(day).distinct()
    now = store.target(spark).join(repaired, F.to_date("created_at") == F.col("day"), "left_semi")
    store_states(current_copy(now, ["amount", "status", "settled_at"]), store.path(f"states/{run}"))

    rows = ledger_rows(store.source_rows(spark), list(COPY_KEY)).groupBy(day) \
        .agg(F.count(F.lit(1)).alias("ledger_rows"))
    kinds = found.groupBy(day).agg(*[F.count_if(F.col("kind") == k).alias(k)
                                     for k in ("missing", "changed", "extra")])
    return rows.join(kinds, "day", "full_outer").select("day", *[
        F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
        for c in ("ledger_rows", "missing", "changed", "extra")])


def dead_letter_replay(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Deliver dead-lettered payments that are valid by now; tell what became of the others.

    Below ``root``, ``unreadable_letters/<run>`` keeps letters that name no
    source row, and ``resolved_letters/<run>`` those whose payment the copy now holds.
    """
    prepare(spark)
    store = SyncStore.for_data_dir(data_dir, root or new_work_dir(spark, "dead_letter_replay"))
    run = uuid.uuid4().hex[:12]
    letters = load(spark, data_dir, "dead_letters") \
        .withColumn("source_id", ops.letter_source(F.col("payload")))
    write_new(letters.filter("source_id is null").drop("source_id"),
              store.path(f"unreadable_letters/{run}"))
    named = letters.filter("source_id is not null")
    rows = write_new(ops.replayable(named, store.source_rows(spark), store.target(spark)),
                     store.path(f"replay_rows/{run}"))
    append_versions(spark, store, to_versioned(rows.filter("lacking")), run)
    outcomes = write_new(ops.letter_outcomes(named, rows), store.path(f"replay_outcomes/{run}"))
    resolved = outcomes.filter(F.col("outcome").isin("replayed", "present")).select("id")
    write_new(named.join(resolved, F.col("source_id") == F.col("id"), "left_semi"),
              store.path(f"resolved_letters/{run}"))
    return outcomes
