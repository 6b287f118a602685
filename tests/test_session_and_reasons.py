"""Scale settings and the quarantine breakdown."""

from pyspark.sql import functions as F

from compare import data_root
from fxledger.operators import messages
from fxledger.session import MB, apply_settings, scale_settings
from fxledger.sources.tables import Tables


def test_scale_settings_size_partitions():
    small = scale_settings(shuffle_bytes=10 * MB, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    big = scale_settings(shuffle_bytes=100 * (1 << 40), cores=8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 200_000
    mid = scale_settings(shuffle_bytes=1 << 40, cores=800)
    assert int(mid["spark.sql.shuffle.partitions"]) == (1 << 40) // (128 * MB)
    assert mid["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_apply_settings_keeps_cluster_values(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    apply_settings(spark, {"spark.sql.shuffle.partitions": "999"})
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_rejects_by_reason_adds_up(spark):
    raw = Tables(spark, data_root("sf0.01")).raw_log
    by_reason = messages.rejects_by_reason(raw).groupBy("arrival_date", "object_type").agg(
        F.sum("messages").alias("n")
    )
    summary = messages.reject_summary(raw).where(F.col("rejected") > 0)
    got = {(r.arrival_date, r.object_type): r.n for r in by_reason.collect()}
    want = {(r.arrival_date, r.object_type): r.rejected for r in summary.collect()}
    assert got == want and got
