"""Declared schemas of the platform's tables.

Nothing is inferred: each table is read with one explicit ``StructType``.
Money is ``decimal(18,2)``; ids, codes and JSON documents are strings;
timestamps are UTC.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

# Domains of the ledger's CHECK constraints, compared exactly.
STATUSES = ("pending", "settled", "failed", "reversed")
TYPES = ("pix", "card", "ted", "boleto")

# Text written over personal data on an erasure request.
ANONYMIZED = "[ANONIMIZADO-LGPD]"

# Defaults of columns the ledger export may omit.
DEFAULT_CURRENCY = "BRL"
DEFAULT_METADATA = "{}"


def _fields(*spec):
    return T.StructType([T.StructField(n, t, True) for n, t in spec])


LEDGER_COLUMNS = (
    "id", "external_id", "amount", "currency", "status", "type",
    "source_institution", "destination_institution", "source_account_id",
    "destination_account_id", "created_at", "settled_at", "metadata",
)

VERSION_COLUMNS = LEDGER_COLUMNS[:-1] + ("version", "ingest_seq")

# Key of the analytical copy: one current row per key.
COPY_KEY = ("source_institution", "type", "created_at", "id")

SCHEMAS = {
    "ledger_transactions": _fields(
        ("id", T.StringType()), ("external_id", T.StringType()),
        ("amount", MONEY), ("currency", T.StringType()),
        ("status", T.StringType()), ("type", T.StringType()),
        ("source_institution", T.StringType()),
        ("destination_institution", T.StringType()),
        ("source_account_id", T.StringType()),
        ("destination_account_id", T.StringType()),
        ("created_at", T.TimestampType()), ("settled_at", T.TimestampType()),
        ("metadata", T.StringType()),
    ),
    "transaction_versions": _fields(
        ("id", T.StringType()), ("external_id", T.StringType()),
        ("amount", MONEY), ("currency", T.StringType()),
        ("status", T.StringType()), ("type", T.StringType()),
        ("source_institution", T.StringType()),
        ("destination_institution", T.StringType()),
        ("source_account_id", T.StringType()),
        ("destination_account_id", T.StringType()),
        ("created_at", T.TimestampType()), ("settled_at", T.TimestampType()),
        ("version", T.TimestampType()), ("ingest_seq", T.LongType()),
    ),
    "reconciliation_events": _fields(
        ("id", T.StringType()), ("transaction_id", T.StringType()),
        ("transaction_created_at", T.TimestampType()),
        ("event_type", T.StringType()),
        ("external_reference", T.StringType()),
        ("amount_expected", MONEY), ("amount_received", MONEY),
        ("difference", MONEY), ("reconciled_at", T.TimestampType()),
        ("notes", T.StringType()),
    ),
    "accounts": _fields(
        ("id", T.StringType()), ("account_number", T.StringType()),
        ("institution_code", T.StringType()),
        ("holder_document", T.StringType()), ("holder_name", T.StringType()),
        ("account_type", T.StringType()), ("status", T.StringType()),
        ("created_at", T.TimestampType()),
    ),
    "institution_configs": _fields(
        ("institution_code", T.StringType()),
        ("institution_name", T.StringType()), ("short_name", T.StringType()),
        ("type", T.StringType()), ("settlement_window", T.StringType()),
        ("fee_schedule", T.StringType()), ("api_endpoint", T.StringType()),
        ("max_tx_per_day", T.IntegerType()), ("supports_pix", T.BooleanType()),
        ("active", T.BooleanType()), ("created_at", T.TimestampType()),
        ("updated_at", T.TimestampType()),
    ),
    "institution_partners": _fields(
        ("id", T.LongType()), ("institution_code", T.StringType()),
        ("partner_name", T.StringType()), ("partnership_type", T.StringType()),
        ("contract_status", T.StringType()),
        ("fee_share", T.DecimalType(5, 4)), ("since", T.DateType()),
    ),
    "users": _fields(
        ("id", T.LongType()), ("full_name", T.StringType()),
        ("document", T.StringType()), ("email", T.StringType()),
        ("status", T.StringType()), ("created_at", T.TimestampType()),
    ),
    "legacy_accounts": _fields(
        ("id", T.LongType()), ("user_id", T.LongType()),
        ("institution_code", T.StringType()),
        ("account_number", T.StringType()), ("account_type", T.StringType()),
        ("status", T.StringType()), ("balance", MONEY),
        ("created_at", T.TimestampType()), ("updated_at", T.TimestampType()),
    ),
    "account_limits": _fields(
        ("account_id", T.LongType()), ("daily_limit", MONEY),
        ("monthly_limit", MONEY), ("per_tx_limit", MONEY),
        ("updated_at", T.TimestampType()),
    ),
    "sync_runs": _fields(
        ("run_id", T.StringType()), ("pipeline", T.StringType()),
        ("started_at", T.TimestampType()), ("finished_at", T.TimestampType()),
        ("rows_read", T.LongType()), ("rows_written", T.LongType()),
        ("lag_seconds", T.DoubleType()), ("duration_ms", T.LongType()),
        ("status", T.StringType()), ("error", T.StringType()),
    ),
    "sync_cursors": _fields(
        ("pipeline", T.StringType()), ("last_value", T.TimestampType()),
        ("last_id", T.StringType()), ("rows_committed", T.LongType()),
        ("committed_at", T.TimestampType()),
    ),
    "query_log": _fields(
        ("event_time", T.TimestampType()), ("type", T.StringType()),
        ("query_kind", T.StringType()), ("query", T.StringType()),
        ("query_duration_ms", T.LongType()), ("written_rows", T.LongType()),
        ("exception", T.StringType()),
    ),
    "dead_letters": _fields(
        ("pipeline", T.StringType()), ("payload", T.StringType()),
        ("error", T.StringType()), ("retries", T.LongType()),
        ("failed_at", T.TimestampType()),
    ),
    "erasure_requests": _fields(
        ("request_id", T.StringType()), ("document", T.StringType()),
        ("status", T.StringType()), ("requested_at", T.TimestampType()),
        ("completed_at", T.TimestampType()),
    ),
}

# Dead-letter rows: the failing record as JSON, the first failing rule.
DLQ_SCHEMA = _fields(
    ("pipeline", T.StringType()), ("payload", T.StringType()),
    ("error", T.StringType()), ("retries", T.IntegerType()),
    ("failed_at", T.TimestampType()),
)

LEGACY_TABLES = (
    "institution_configs", "institution_partners", "users",
    "legacy_accounts", "account_limits",
)
