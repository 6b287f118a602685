"""Jobs over the raw message log and the stream records: ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.operators import cursors, ingest, messages, patterns, positions, rawlog
from fxledger.session import cut_lineage, fresh_folder
from fxledger.sources.scan import scan_table as scan
from fxledger.sources.store import LedgerStore
from fxledger.sources.tables import RAW_COLUMNS, Tables, table_path

TOPIC = "transactions"
PARTITION_COUNT = 400


def extract_envelope(spark: SparkSession, root: str) -> DataFrame:
    """Stream records as raw-log shaped rows."""
    return messages.extract_envelope(Tables(spark, root).bus_records)


def resume_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Starting offset per partition for a stream without a checkpoint."""
    return ingest.resume_offsets(spark, Tables(spark, root).raw_log, TOPIC, PARTITION_COUNT)


def drop_replayed(spark: SparkSession, root: str) -> DataFrame:
    """One record per position, none that the raw log already holds."""
    t = Tables(spark, root)
    return ingest.drop_replayed(t.bus_records, t.raw_log).select(
        "topic", "partition", "offset", "key", "value", "timestamp"
    )


def assign_ingest_ids(spark: SparkSession, root: str) -> DataFrame:
    """Serial ids for the records not landed yet, after the log's highest id."""
    t = Tables(spark, root)
    new = ingest.drop_replayed(t.bus_records, t.raw_log)
    return ingest.assign_ingest_ids(new, ingest.max_ingest_id(t.raw_log)).select(
        "topic", "partition", "offset", "id"
    )


def landed_so_far(store: LedgerStore) -> tuple[int, DataFrame]:
    """The highest ingest id of the store's raw log and its offset ranges.

    Both are kept beside the log, so the log itself is read only before the first
    batch, and after a crash: then just the days that the broken batch wrote to.
    """
    found = store.landing()
    if found is None:
        raw = store.read("raw_log")
        last, ranges = ingest.max_ingest_id(raw), cut_lineage(positions.offset_ranges(raw))
        store.set_landing(last, [], ranges)
        return last, ranges
    last, days, ranges = found
    if days:
        late = cut_lineage(store.read("raw_log", min(days), max(days), days).where(F.col("id") > last).select("id", *ingest.POSITION))
        last = ingest.max_ingest_id(late, last)
        ranges = cut_lineage(positions.merged(ranges.unionByName(positions.offset_ranges(late))))
    return last, ranges


def land_batch(store: LedgerStore, records: DataFrame) -> DataFrame:
    """Append every not-yet-landed record of ``records`` to the store's raw
    log with fresh ingest ids; returns the rows appended.

    Safe to rerun: positions already in the log are dropped first. The days that
    a batch will write to are noted before its rows are written, and its offsets
    and ids after them. So a batch that broke off is found and completed by the
    next one, and staging leaves it until it is complete.
    """
    last, ranges = landed_so_far(store)
    new = positions.outside(records.dropDuplicates(ingest.POSITION), ranges)
    numbered = ingest.assign_ingest_ids(new, last)
    landed = messages.extract_envelope(numbered, keep=["id"]).select(*RAW_COLUMNS).checkpoint()
    days = [r.day for r in landed.select(F.to_date("msg_dttm").alias("day")).distinct().collect()]
    if days:
        store.set_landing(last, days, ranges)
        store.append("raw_log", landed)
        ranges = positions.merged(ranges.unionByName(positions.offset_ranges(landed)))
    store.set_landing(ingest.max_ingest_id(landed, last), [], cut_lineage(ranges))
    return landed


def append_raw(spark: SparkSession, root: str) -> DataFrame:
    """The raw log after one batch ingest of the stream records."""
    store = LedgerStore(spark, fresh_folder(spark, "append-raw")).based_on(root, ["raw_log"])
    land_batch(store, Tables(spark, root).bus_records)
    return store.read("raw_log")


def offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Missing offset ranges inside each topic partition of the raw log."""
    return rawlog.offset_gaps(Tables(spark, root).raw_log)


def ingest_volume(spark: SparkSession, root: str) -> DataFrame:
    """Daily raw-log volume by topic and message type."""
    return rawlog.ingest_volume(Tables(spark, root).raw_log)


def producer_resends(spark: SparkSession, root: str) -> DataFrame:
    """Identical message texts landed at several positions."""
    return rawlog.producer_resends(Tables(spark, root).raw_log)


def payload_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Payload fields per message type with null, text and number counts."""
    return rawlog.payload_field_profile(Tables(spark, root).raw_log)


def arrival_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate send-to-arrival delay quantiles per arrival day."""
    return rawlog.arrival_lag_quantiles(Tables(spark, root).raw_log)


def scan_table(spark: SparkSession, root: str) -> DataFrame:
    """The raw log read in parallel from its store."""
    return scan(spark, table_path(root, "raw_log"))


def read_cursor(spark: SparkSession, root: str) -> DataFrame:
    """Each workflow's last loaded id."""
    return cursors.read_cursor(Tables(spark, root).load_cursors)


def incremental_slice(spark: SparkSession, root: str) -> DataFrame:
    """Transaction messages after their arrival day's cursor."""
    t = Tables(spark, root)
    return cursors.incremental_slice(t.raw_log, t.load_cursors, messages.TRANSACTION)


def ordered_slice(spark: SparkSession, root: str) -> DataFrame:
    """Rate messages after their arrival day's cursor, in id order."""
    t = Tables(spark, root)
    return cursors.ordered_slice(t.raw_log, t.load_cursors, messages.CURRENCY)


def parse_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Every valid transaction message as typed staged columns."""
    return messages.parse_transactions(Tables(spark, root).raw_log)


def parse_rates(spark: SparkSession, root: str) -> DataFrame:
    """Every valid rate message as typed staged columns."""
    return messages.parse_rates(Tables(spark, root).raw_log)


def message_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Transaction and rate messages that fail their parse, with a reason."""
    rejected = messages.message_rejects(Tables(spark, root).raw_log)
    store = LedgerStore(spark, fresh_folder(spark, "message-rejects"))
    store.append("quarantine", rejected)
    return store.read("quarantine")


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Parsed and quarantined messages per arrival day and type."""
    return messages.reject_summary(Tables(spark, root).raw_log)



def rejects_by_reason(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined messages per arrival day, type and failed rule."""
    return messages.rejects_by_reason(Tables(spark, root).raw_log)


def reject_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined messages grouped by what is wrong in them."""
    return patterns.reject_patterns(messages.message_rejects(Tables(spark, root).raw_log))
