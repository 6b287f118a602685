"""Reading the raw log in parallel, from files or from a database table split
on id ranges. The database is Derby running inside the Spark JVM (no server,
no port) and lives only for the test."""

import uuid

from compare import assert_same_rows, data_root
from fxledger.sources.scan import scan_jdbc, scan_table, write_jdbc
from fxledger.sources.tables import Tables, table_path


def test_parquet_scan_keeps_rows_and_types(spark):
    root = data_root("odd")
    got = scan_table(spark, table_path(root, "raw_log"))
    original = Tables(spark, root).raw_log
    assert got.schema == original.schema
    assert_same_rows([tuple(r) for r in original.collect()], [tuple(r) for r in got.collect()])


def test_jdbc_scan_split_on_id_ranges(spark):
    url = f"jdbc:derby:memory:fxledger{uuid.uuid4().hex};create=true"
    opts = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    raw = Tables(spark, data_root("sf0.001")).raw_log
    write_jdbc(raw, url, "RAW_LOG", opts)
    for ranges in (None, 1, 7, 64):
        got = scan_jdbc(spark, url, "RAW_LOG", opts, ranges=ranges)
        assert got.rdd.getNumPartitions() == min(ranges or 1, raw.count())
        assert_same_rows([tuple(r) for r in raw.collect()], [tuple(r) for r in got.collect()])
