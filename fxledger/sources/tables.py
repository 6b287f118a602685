"""The ledger's tables: names, schemas and readers.

Every table is a Parquet folder (or file) named after the table under one
root folder. Readers return lazy DataFrames, so Catalyst prunes columns and
pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TXN_COLUMNS = [
    "id", "object_id", "msg_dttm", "sent_dttm", "operation_id",
    "account_number_from", "account_number_to", "currency_code", "country",
    "status", "transaction_type", "amount", "transaction_dt",
]
RATE_COLUMNS = [
    "id", "object_id", "msg_dttm", "sent_dttm", "date_update",
    "currency_code", "currency_code_with", "currency_with_div",
]
RAW_COLUMNS = [
    "id", "object_id", "object_type", "msg_value", "topic", "partition",
    "offset", "msg_dttm",
]
MART_COLUMNS = [
    "date_update", "currency_from", "amount_total", "cnt_transactions",
    "avg_transactions_per_account", "cnt_accounts_make_transactions",
]

TXN_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("object_id", T.StringType()),
    T.StructField("msg_dttm", T.TimestampNTZType()),
    T.StructField("sent_dttm", T.TimestampNTZType()),
    T.StructField("operation_id", T.StringType()),
    T.StructField("account_number_from", T.LongType()),
    T.StructField("account_number_to", T.LongType()),
    T.StructField("currency_code", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("amount", T.DecimalType(14, 2)),
    T.StructField("transaction_dt", T.TimestampNTZType()),
])
RATE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("object_id", T.StringType()),
    T.StructField("msg_dttm", T.TimestampNTZType()),
    T.StructField("sent_dttm", T.TimestampNTZType()),
    T.StructField("date_update", T.TimestampNTZType()),
    T.StructField("currency_code", T.LongType()),
    T.StructField("currency_code_with", T.LongType()),
    T.StructField("currency_with_div", T.DecimalType(14, 13)),
])
RAW_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("object_id", T.StringType()),
    T.StructField("object_type", T.StringType()),
    T.StructField("msg_value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("msg_dttm", T.TimestampNTZType()),
])
RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("timestampType", T.IntegerType()),
])
CURSOR_SCHEMA = T.StructType([
    T.StructField("workflow_key", T.StringType()),
    T.StructField("workflow_settings", T.StringType()),
])
MART_SCHEMA = T.StructType([
    T.StructField("date_update", T.DateType()),
    T.StructField("currency_from", T.LongType()),
    T.StructField("amount_total", T.DecimalType(14, 2)),
    T.StructField("cnt_transactions", T.LongType()),
    T.StructField("avg_transactions_per_account", T.DecimalType(14, 2)),
    T.StructField("cnt_accounts_make_transactions", T.LongType()),
])
COPY_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    "pay_txn": TXN_SCHEMA,
    "pay_rate": RATE_SCHEMA,
    "raw_log": RAW_SCHEMA,
    "bus_records": RECORD_SCHEMA,
    "load_cursors": CURSOR_SCHEMA,
    "mart_published": MART_SCHEMA,
    "copy_lines": COPY_LINE_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one ledger table from ``root``; columns come back in schema order."""
    df = spark.read.parquet(table_path(root, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema])


class Tables:
    """The ledger tables under one root folder, read lazily by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
