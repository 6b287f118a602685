"""Comma-separated transaction files: bulk export and bulk load.

Format: one header line naming the 13 staged columns, then one transaction
per line in that order. An empty text, or one holding a comma, a quote, a line
break or surrounding spaces, is double-quoted with inner quotes doubled; NULL is
an empty field; timestamps are ``yyyy-MM-dd HH:mm:ss.SSSSSS``.

Loading validates every line with built-in expressions and diverts empty,
short, long or mistyped lines to a quarantine with the file, line number
and reason. It takes one record per line, so files of any size are read in
parallel. Exported files are bounded in size and are read back one per task,
line breaks inside quotes included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxledger.operators.joins import bounded_broadcast
from fxledger.sources.tables import TXN_COLUMNS, TXN_SCHEMA

HEADER = ",".join(TXN_COLUMNS)
MAX_LINES_PER_FILE = 200_000

# A comma and the field after it: quoted (quotes doubled inside), or anything up
# to the next comma. Possessive, so a long field takes neither stack nor retries.
_NEXT_FIELD = r'\G,("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|(?!")[^,]*+)'

_INTEGER = r"^-?\d+\z"
_MONEY = r"^-?\d{1,12}(\.\d{1,2})?\z"
_TIMESTAMP = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?\z"
_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

INTEGER_COLUMNS = {"id", "account_number_from", "account_number_to", "currency_code"}
TIMESTAMP_COLUMNS = {"msg_dttm", "sent_dttm", "transaction_dt"}
NULLABLE_COLUMNS = {"transaction_dt"}


def _quote(text: Column) -> Column:
    needs = text.rlike(r'[,"\r\n]|^\s|\s\z|^\z')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(needs, quoted).otherwise(text)


def format_lines(txn: DataFrame) -> DataFrame:
    """Each staged row as one CSV line in column ``line``."""
    fields = []
    for name in TXN_COLUMNS:
        c = F.col(name)
        if name in TIMESTAMP_COLUMNS:
            text = F.date_format(c, _TIMESTAMP_FORMAT)
        else:
            text = c.cast("string")
        fields.append(_quote(text))
    return txn.select(F.concat_ws(",", *fields).alias("line"))


def export_csv(txn: DataFrame, path: str, max_lines_per_file: int = MAX_LINES_PER_FILE) -> None:
    """Write staged transactions as CSV files, each starting with the header.

    Lines are formatted by Spark expressions and spread over
    ``rows / max_lines_per_file`` file groups by a content hash. Each group is
    one task and one file; its header row sorts first.
    """
    lines = format_lines(txn)
    total = lines.count()
    groups = max(1, -(-total // max_lines_per_file))
    body = lines.select(
        F.pmod(F.xxhash64("line"), F.lit(groups)).cast("int").alias("_file"),
        F.lit(1).alias("_order"),
        "line",
    )
    spark = txn.sparkSession
    headers = spark.range(groups).select(
        F.col("id").cast("int").alias("_file"), F.lit(0).alias("_order"), F.lit(HEADER).alias("line")
    )
    (
        body.unionByName(headers)
        .repartition(groups, "_file")
        .sortWithinPartitions("_file", "_order")
        .select("_file", "line")
        .write.mode("overwrite")
        .partitionBy("_file")
        .text(path)
    )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """The staged transactions that ``export_csv`` wrote to ``path``. A value
    that doesn't fit its column raises, since only this format is expected."""
    text = ", ".join(f"{name} string" for name in TXN_COLUMNS)
    rows = spark.read.csv(
        path, schema=text, header=True, multiLine=True, lineSep="\n", quote='"', escape='"', mode="FAILFAST",
        nullValue="\0",  # stands for unquoted empty fields; a quoted one stays an empty text
    )
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in TXN_SCHEMA])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the files under ``path`` as (file_name, line_no, line).

    A large file is read as several splits in parallel, so no task sees a
    whole file. Each split's lines are contiguous in its task and numbered
    there; a small table with one row per split (its line count, cumulated
    over the earlier splits of the same file) supplies the offset. The lines
    are stored once before, so both steps see the same splits.
    """
    df = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    ).checkpoint()
    splits = df.groupBy("file_name", "_block").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_name", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    numbered = df.join(bounded_broadcast(offsets), ["file_name", "_block"])
    line_no = F.col("_before") + F.col("_pos") - F.col("_first") + F.lit(1)
    return numbered.select("file_name", line_no.cast("bigint").alias("line_no"), "line")


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed columns of every non-header line plus ``_reason`` (NULL if valid)."""
    body = lines.where(F.col("line") != HEADER)
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.col("line")), F.lit(_NEXT_FIELD), F.lit(1))
    parts = body.withColumn("_raw", fields).select(
        "*",
        F.transform("_raw", _unquote).alias("_f"),
        F.size("_raw").alias("_n"),
        (F.length(F.array_join("_raw", ",")) == F.length("line")).alias("_whole"),
    )
    values: dict[str, Column] = {}
    rules: list[tuple[Column, str]] = [
        (F.length("line") > 0, "empty line"),
        (F.col("_whole"), "unbalanced quotes"),
        (F.col("_n") == len(TXN_COLUMNS), f"line does not have {len(TXN_COLUMNS)} fields"),
    ]
    for i, name in enumerate(TXN_COLUMNS):
        text = F.get("_f", F.lit(i))
        if name in INTEGER_COLUMNS:
            value = F.when(text.rlike(_INTEGER), text.try_cast("bigint"))
            rules.append((value.isNotNull(), f"{name} is not an integer"))
        elif name == "amount":
            value = F.when(text.rlike(_MONEY), text.try_cast("decimal(14,2)"))
            rules.append((value.isNotNull(), f"{name} is not a decimal(14,2)"))
        elif name in TIMESTAMP_COLUMNS:
            value = F.when(text.rlike(_TIMESTAMP), text.try_cast("timestamp_ntz"))
            ok = value.isNotNull()
            if name in NULLABLE_COLUMNS:
                ok = ok | (text == "")
            rules.append((ok, f"{name} is not a timestamp"))
        else:
            value = text
            rules.append((F.length(text) > 0, f"{name} is empty"))
        values[name] = value
    reason = None
    for ok, why in rules:
        bad = ~F.coalesce(ok, F.lit(False))
        reason = F.when(bad, F.lit(why)) if reason is None else reason.when(bad, F.lit(why))
    return parts.select(
        "file_name", "line_no", "line", *[v.alias(k) for k, v in values.items()], reason.alias("_reason")
    )


def csv_bulk_load(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loaded, quarantined) lines. Loaded rows keep file and line number;
    quarantined lines keep the text and the first failed rule. Lines are parsed
    once, into a checkpoint that both results read."""
    parsed = parse_lines(lines).checkpoint()
    loaded = parsed.where(F.col("_reason").isNull()).select("file_name", "line_no", *TXN_COLUMNS)
    rejected = parsed.where(F.col("_reason").isNotNull()).select(
        "file_name", "line_no", "line", F.col("_reason").alias("reason")
    )
    return loaded, rejected
