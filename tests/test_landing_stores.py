from __future__ import annotations

import datetime as dt

import pytest

from spendmeter.sources.landing import land_usage_files
from spendmeter.sources.schemas import USAGE_RECORDS
from spendmeter.sources.tables import SchemaMismatch, read_table


def test_files_that_only_spark_opens_are_landed(spark, tmp_path):
    row = {f.name: None for f in USAGE_RECORDS.fields} | {"record_id": "a"}
    good = spark.createDataFrame([tuple(row.values())], USAGE_RECORDS).coalesce(1)
    good.write.parquet(str(tmp_path / "in/good"))
    good.drop("sku_name").write.parquet(str(tmp_path / "in/lacking"))
    (tmp_path / "in/broken.parquet").write_bytes(b"made up for the test, not a Parquet file")
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.landing.link./in", f"file://{tmp_path}/in")
    landed = land_usage_files(spark, "viewfs://landing/in", str(tmp_path / "out"))
    assert [r.record_id for r in landed.collect()] == ["a"]
    rejected = spark.read.parquet(str(tmp_path / "out/rejected_files")).collect()
    assert sorted(r.path.split("/in/")[1].split("/")[0] for r in rejected) == ["broken.parquet", "lacking"]


def test_a_table_that_only_spark_opens_fails_if_one_file_lacks_a_column(spark, tmp_path):
    row = {f.name: None for f in USAGE_RECORDS.fields} | {"record_id": "a"}
    whole = spark.createDataFrame([tuple(row.values())], USAGE_RECORDS).coalesce(1)
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.tables.link./in", f"file://{tmp_path}")
    whole.write.parquet(str(tmp_path / "usage"))
    whole.write.mode("append").parquet(str(tmp_path / "usage"))
    assert read_table(spark, "viewfs://tables/in/usage", "usage_records").count() == 2
    whole.drop("billing_origin_product").write.mode("append").parquet(str(tmp_path / "usage"))
    with pytest.raises(SchemaMismatch, match="billing_origin_product"):
        read_table(spark, "viewfs://tables/in/usage", "usage_records")


def test_a_second_run_lands_only_new_files(spark, tmp_path):
    def usage(*rows):
        blank = {f.name: None for f in USAGE_RECORDS.fields}
        return spark.createDataFrame([tuple((blank | {"record_id": i, "usage_date": dt.date(2025, 1, day)}).values()) for i, day in rows], USAGE_RECORDS).coalesce(1)

    landing, out = str(tmp_path / "in"), tmp_path / "out"
    usage(("a", 1), ("b", 2)).write.parquet(landing)
    land_usage_files(spark, landing, str(out))
    first = {f: f.stat().st_mtime_ns for f in (out / "usage").rglob("*.parquet")}
    usage(("b", 2), ("c", 2), ("c", 2)).write.mode("append").parquet(landing)
    for _ in range(2):
        assert sorted(r.record_id for r in land_usage_files(spark, landing, str(out)).collect()) == ["a", "b", "c"]
        assert {f: f.stat().st_mtime_ns for f in first} == first
        assert [p.name for p in (out / "usage/landing=1").glob("usage_date=*")] == ["usage_date=2025-01-02"]
        assert not (out / "usage/landing=2").exists()
        assert spark.read.parquet(str(out / "landed_files")).groupBy("landing").count().count() == 2
