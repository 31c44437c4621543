"""Strict reading by declared schema, and landing of raw usage files with rejection of broken files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from spendmeter.sources.landing import land_usage_files
from spendmeter.sources.tables import SchemaMismatch, read_table, table_path


def test_missing_column_fails(spark, sf0001, out_dir):
    src = spark.read.parquet(table_path(sf0001, "contracts")).drop("contract_years")
    path = os.path.join(out_dir, "contracts.parquet")
    src.write.parquet(path)
    with pytest.raises(SchemaMismatch, match="missing"):
        read_table(spark, path, "contracts")


def test_mistyped_column_fails(spark, sf0001, out_dir):
    src = spark.read.parquet(table_path(sf0001, "contracts")).withColumn("contract_years", F.col("contract_years").cast("string"))
    path = os.path.join(out_dir, "contracts.parquet")
    src.write.parquet(path)
    with pytest.raises(SchemaMismatch, match="mistyped"):
        read_table(spark, path, "contracts")


@pytest.mark.parametrize("change", [{"drop": "usage_quantity"}, {"as_text": "usage_quantity"}])
def test_one_wrong_file_among_several_fails(spark, sf0001, out_dir, change):
    usage = spark.read.parquet(table_path(sf0001, "usage_records"))
    wrong = usage.drop(change["drop"]) if "drop" in change else usage.withColumn("usage_quantity", F.col("usage_quantity").cast("string"))
    path = os.path.join(out_dir, "usage_records")
    usage.coalesce(1).write.parquet(path)
    assert read_table(spark, path, "usage_records").count() == usage.count()
    wrong.coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="usage_quantity"):
        read_table(spark, path, "usage_records")


def test_unused_extra_columns_are_ignored(spark, sf0001, out_dir):
    src = spark.read.parquet(table_path(sf0001, "contracts")).withColumn("extra", F.lit(1))
    path = os.path.join(out_dir, "contracts.parquet")
    src.write.parquet(path)
    assert "extra" not in read_table(spark, path, "contracts").columns


def test_landing_rejects_broken_files_and_drops_copies(spark, sf0001, out_dir):
    usage = spark.read.parquet(table_path(sf0001, "usage_records"))
    landing = os.path.join(out_dir, "landing")
    good = usage.where(F.col("ingestion_date") < "2024-01-01")
    good.coalesce(1).write.parquet(os.path.join(landing, "day1"))
    # The same rows again: a repeated delivery of whole files.
    good.coalesce(1).write.parquet(os.path.join(landing, "day1_again"))
    later = usage.where(F.col("ingestion_date") >= "2024-01-01")
    later.coalesce(1).write.parquet(os.path.join(landing, "day2"))
    later.drop("usage_quantity").coalesce(1).write.parquet(os.path.join(landing, "broken_missing"))
    later.withColumn("account_id", F.col("account_id").cast("string")).coalesce(1).write.parquet(
        os.path.join(landing, "broken_type")
    )
    out = os.path.join(out_dir, "landed")
    landed = land_usage_files(spark, landing, out)
    first_count = landed.count()
    assert first_count == usage.select("record_id").distinct().count()
    assert landed.select("record_id").distinct().count() == landed.count()
    rejected = spark.read.parquet(os.path.join(out, "rejected_files")).collect()
    assert len(rejected) == 2
    assert {("missing" in r.problem) for r in rejected} == {True, False}
    again = land_usage_files(spark, landing, out)
    assert again.count() == first_count
