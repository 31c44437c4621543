"""Landing later deliveries on top of the usage table. All rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from spendmeter.plans import jobs
from spendmeter.sources import deliveries
from spendmeter.sources.schemas import USAGE_RECORDS


def usage(spark, *ids):
    blank = {f.name: None for f in USAGE_RECORDS.fields}
    return spark.createDataFrame([tuple((blank | {"record_id": i}).values()) for i in ids], USAGE_RECORDS).coalesce(1)


def landed(spark, folder):
    log = jobs.usage_delivery_intake(spark, str(folder / "in"), output_dir=str(folder / "out")).collect()
    ids = sorted(r.record_id for r in deliveries.delivered_usage(spark, str(folder / "out")).collect())
    return {r.delivery: (r.missing_columns, r.mistyped_columns, r.delivered_rows, r.new_records) for r in log}, ids


def test_only_new_records_of_whole_deliveries_are_added(spark, tmp_path):
    def deliver(number, rows):
        rows.write.mode("append").parquet(str(tmp_path / f"in/usage_delivery_{number}.parquet"))

    usage(spark, "a", "a", "b").write.parquet(str(tmp_path / "in/usage_records.parquet"))
    assert landed(spark, tmp_path) == ({}, ["a", "b"])
    deliver(1, usage(spark, "b", "c", "c").select("custom_tags", *[c for c in USAGE_RECORDS.names if c != "custom_tags"], F.lit(1).alias("more")))
    deliver(2, usage(spark, "x").drop("cloud", "account_id").withColumn("usage_quantity", F.lit(1.0)))
    deliver(3, usage(spark))
    deliver(4, usage(spark, "y").withColumn("identity_metadata", F.struct(F.lit(1).alias("run_as"))))
    deliver(10, usage(spark, "d", "e"))
    deliver(9, usage(spark, "C", "d"))
    expected = {
        "usage_delivery_1": ([], [], 3, 1), "usage_delivery_2": (["account_id", "cloud"], ["usage_quantity"], 1, 0),
        "usage_delivery_3": ([], [], 0, 0), "usage_delivery_4": ([], ["identity_metadata"], 1, 0),
        "usage_delivery_9": ([], [], 2, 2), "usage_delivery_10": ([], [], 2, 1)}
    for _ in range(2):
        assert landed(spark, tmp_path) == (expected, ["C", "a", "b", "c", "d", "e"])
    deliver(11, usage(spark, "e", "f"))
    deliver(12, usage(spark, "z"))
    deliver(12, usage(spark, "z").drop("sku_name"))  # one file of two lacks a column
    expected |= {"usage_delivery_11": ([], [], 2, 1), "usage_delivery_12": (["sku_name"], [], 2, 0)}
    assert landed(spark, tmp_path) == (expected, ["C", "a", "b", "c", "d", "e", "f"])


def test_a_stopped_run_is_repeated(spark, tmp_path, monkeypatch):
    usage(spark, "a").write.parquet(str(tmp_path / "in/usage_records.parquet"))
    landed(spark, tmp_path)
    usage(spark, "b").write.parquet(str(tmp_path / "in/usage_delivery_1.parquet"))

    def stop(*_):
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as patch:
        patch.setattr(deliveries, "write_marker", stop)
        with pytest.raises(RuntimeError):
            landed(spark, tmp_path)
    assert [r.record_id for r in deliveries.delivered_usage(spark, str(tmp_path / "out")).collect()] == ["a"]
    assert landed(spark, tmp_path) == ({"usage_delivery_1": ([], [], 1, 1)}, ["a", "b"])
