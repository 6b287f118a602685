"""Bulk files, table layout and keyed state."""

import os

import duckdb
from pyspark.sql import functions as F

from compare import assert_same_rows, data_root
from fxledger.plans import storage
from fxledger.plans.sql import statement
from fxledger.session import fresh_folder
from fxledger.sources import csvfiles
from fxledger.sources.store import LedgerStore
from fxledger.sources.tables import TXN_COLUMNS, Tables


def test_export_csv_round_trip(spark):
    root = data_root("odd")
    back = storage.export_csv(spark, root)
    original = Tables(spark, root).pay_txn
    assert_same_rows([tuple(r) for r in original.collect()], [tuple(r) for r in back.collect()])


def test_csv_quoting_and_quarantine(spark):
    # Made-up lines: a quoted country with a comma and a doubled quote, a short
    # line, an empty line and a line with an unparseable timestamp.
    good = '1,o,2022-11-01 10:00:00.123456,2022-11-01 10:00:00,o,1,2,420,"A, ""B""",done,t,12.50,'
    lines = [
        ("f.csv", 1, csvfiles.HEADER),
        ("f.csv", 2, good),
        ("f.csv", 3, "1,o,2022-11-01 10:00:00"),
        ("f.csv", 4, ""),
        ("f.csv", 5, good.replace("2022-11-01 10:00:00,o", "yesterday,o")),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    loaded, rejected = csvfiles.csv_bulk_load(df)
    rows = loaded.collect()
    assert len(rows) == 1 and rows[0].country == 'A, "B"' and rows[0].transaction_dt is None
    assert sorted(r.line_no for r in rejected.collect()) == [3, 4, 5]


def test_bulk_load_takes_quotes_verbatim_and_long_fields(spark):
    # Made-up lines: a quote inside an unquoted field, a very long quoted field,
    # a quoted field with text after its closing quote, and one never closed.
    line = "1,o,2022-11-01 10:00:00,2022-11-01 10:00:00,o,1,2,420,{},done,t,12.50,"
    long = "x," * 500_000 + '""'
    fields = ['a"b', f'"{long}"', '"a"b', '"a']
    df = spark.createDataFrame([("f.csv", n, line.format(f)) for n, f in enumerate(fields)], "file_name string, line_no bigint, line string")
    loaded, rejected = csvfiles.csv_bulk_load(df)
    assert {r.line_no: r.country for r in loaded.collect()} == {0: 'a"b', 1: "x," * 500_000 + '"'}
    assert {r.line_no: r.reason for r in rejected.collect()} == {2: "unbalanced quotes", 3: "unbalanced quotes"}


def test_bulk_load_appends_to_the_staged_table(spark):
    line = "{},o,2022-11-01 10:00:00,2022-11-01 10:00:00,o,1,2,420,{},done,t,12.50,2022-11-01 10:00:00"
    texts = [("b.csv", 1, line.format(7, "second")), ("a.csv", 2, line.format(7, "first")), ("a.csv", 3, "short")]
    lines = spark.createDataFrame(texts, "file_name string, line_no bigint, line string")
    store = LedgerStore(spark, fresh_folder(spark, "test-bulk-load"))
    storage.load_lines_into(store, lines, once=True)
    storage.load_lines_into(store, lines, once=True)
    assert [(r.id, r.country) for r in store.read("pay_txn").collect()] == [(7, "first")]
    storage.load_lines_into(store, lines)
    assert store.read("pay_txn").count() == 3


def test_metrics_after_file_load(spark):
    """The mart of touched days, stated over the staged rows and the first line of each new id."""
    root = data_root("sf0.001")
    loaded, _ = csvfiles.csv_bulk_load(Tables(spark, root).copy_lines)
    lines = loaded.toPandas()
    con = duckdb.connect()
    con.register("lines", lines)
    con.execute(f"CREATE VIEW pay_rate AS FROM '{root}/pay_rate.parquet'")
    columns = ", ".join(TXN_COLUMNS)
    con.execute(f"CREATE TABLE added AS SELECT {columns} FROM lines WHERE id NOT IN (SELECT id FROM '{root}/pay_txn.parquet') QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name, line_no) = 1")
    con.execute(f"CREATE VIEW pay_txn AS SELECT {columns} FROM '{root}/pay_txn.parquet' UNION ALL FROM added")
    expected = con.execute(f"SELECT * FROM ({statement('global_metrics')}) WHERE date_update IN (SELECT CAST(transaction_dt AS DATE) FROM added)").fetchall()
    assert expected
    assert_same_rows(expected, [tuple(r) for r in storage.metrics_after_file_load(spark, root).collect()])


def test_csv_bulk_load_accounts_for_every_line(spark):
    t = Tables(spark, data_root("sf0.01"))
    loaded, rejected = csvfiles.csv_bulk_load(t.copy_lines)
    headers = t.copy_lines.where(F.col("line") == csvfiles.HEADER).count()
    assert loaded.count() + rejected.count() + headers == t.copy_lines.count()


def test_partitioned_write_prunes_days(spark):
    root = data_root("odd")
    path = fresh_folder(spark, "test-by-day")
    storage.write_partitioned(Tables(spark, root).pay_txn, path)
    back = storage.read_partitioned(spark, path)
    assert back.count() == Tables(spark, root).pay_txn.count()
    assert back.where(F.col("business_date").isNull()).count() == Tables(spark, root).pay_txn.where("transaction_dt is null").count()
    one_day = back.where(F.col("business_date") == "2022-10-05")
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "business_date" in plan
    assert one_day.select(F.input_file_name()).distinct().count() >= 1
    files = {r[0] for r in one_day.select(F.input_file_name()).distinct().collect()}
    assert all("business_date=2022-10-05" in f for f in files)


def test_dedupe_keeps_one_copy_per_id(spark):
    back = storage.dedupe_transactions(spark, data_root("odd"))
    assert back.count() == back.select("id").distinct().count()
    assert back.columns == TXN_COLUMNS


def test_operation_state_merge_is_idempotent(spark):
    t = Tables(spark, data_root("sf0.001"))
    once = storage.merge_operation_state(spark.createDataFrame([], t.pay_txn.select(*storage.STATE_COLUMNS).schema), t.pay_txn)
    twice = storage.merge_operation_state(once, t.pay_txn)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.count() == t.pay_txn.select("operation_id").distinct().count()


def test_line_numbers_across_splits(spark):
    # Made-up files: one large enough to be read as many splits, with empty
    # lines, a repeated line and long lines; one small file beside it.
    folder = fresh_folder(spark, "test-line-numbers")
    os.makedirs(folder)
    big = [f"{i},{'x' * (i % 50)}" if i % 7 else "" for i in range(1, 3001)]
    big[100] = big[101] = "same text"
    with open(os.path.join(folder, "big.csv"), "w") as f:
        f.write("\n".join(big) + "\n")
    with open(os.path.join(folder, "small.csv"), "w") as f:
        f.write("a\nb\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = csvfiles.read_lines(spark, folder)
        assert spark.read.text(folder).rdd.getNumPartitions() > 10
        got = sorted((os.path.basename(r.file_name), r.line_no, r.line) for r in lines.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    expected = [("big.csv", i + 1, text) for i, text in enumerate(big)]
    expected += [("small.csv", 1, "a"), ("small.csv", 2, "b")]
    assert got == sorted(expected)
