"""Multilateral netting: what each institution pays or receives per due date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CODE_LENGTH = 8


def full_code(code: Column) -> Column:
    """An institution code with the leading zeros that a numeric export drops."""
    return F.when(F.length(code) < CODE_LENGTH, F.lpad(code, CODE_LENGTH, "0")).otherwise(code)


def settlement_days(configs: DataFrame) -> DataFrame:
    """Days from payment to settlement (``days``) per source institution, from ``D+n``."""
    days = F.regexp_extract("settlement_window", r"\AD\+([0-9]{1,4})\z", 1).try_cast("int")
    return configs.select(full_code(F.col("institution_code")).alias("code"), days.alias("days")) \
        .filter("days is not null").groupBy("code").agg(F.max("days").alias("days"))


def without_due_date(payments: DataFrame, configs: DataFrame) -> DataFrame:
    """Settled payments whose source has no settlement window to date them by."""
    days = settlement_days(configs)
    settled = payments.filter(F.col("status") == "settled")
    return settled.join(days, full_code(F.col("source_institution")) == F.col("code"), "left_anti")


def net_settlement(payments: DataFrame, configs: DataFrame) -> DataFrame:
    """Per due date and institution: amounts sent, received and the difference.

    Payments are summed per day and pair of institutions before they are
    dated, so a hot institution shuffles a row per day and partner.
    """
    pairs = payments.filter(F.col("status") == "settled").groupBy(
        F.to_date("created_at").alias("day"), full_code(F.col("source_institution")).alias("source"),
        full_code(F.col("destination_institution")).alias("destination")) \
        .agg(F.sum("amount").cast("decimal(28,2)").alias("amount"))
    due = pairs.join(settlement_days(configs), F.col("source") == F.col("code")) \
        .withColumn("due_date", F.date_add("day", F.col("days")))
    none = F.lit(0).cast("decimal(28,2)")
    sides = due.select("due_date", F.explode(F.array(
        F.struct(F.col("source").alias("code"), F.col("amount").alias("sent"), none.alias("received")),
        F.struct(F.col("destination").alias("code"), none.alias("sent"), F.col("amount").alias("received")),
    )).alias("s"))
    totals = sides.groupBy("due_date", F.col("s.code").alias("institution_code")).agg(
        F.sum("s.sent").cast("decimal(28,2)").alias("sent"),
        F.sum("s.received").cast("decimal(28,2)").alias("received"))
    return totals.withColumn("net", (F.col("received") - F.col("sent")).cast("decimal(28,2)"))
