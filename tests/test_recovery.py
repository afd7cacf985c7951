"""What loads, topics and streams do after an interruption or without any input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from retailflow.functions.numbers import to_money
from retailflow.plans import sales


def test_ids_stay_unique_after_a_load_that_stopped(spark, data_dir, scratch_dir, monkeypatch):
    source, target = f"{data_dir}/sf0.001/raw_sales.parquet", f"{scratch_dir}/sales"
    append = sales.append_table

    def stop_after_append(*args, **kwargs):
        append(*args, **kwargs)
        raise InterruptedError

    monkeypatch.setattr(sales, "append_table", stop_after_append)
    with pytest.raises(InterruptedError):
        sales.run_sales_load(spark, source, target, fmt="parquet")
    monkeypatch.setattr(sales, "append_table", append)
    sales.run_sales_load(spark, source, target, fmt="parquet")
    ids = spark.read.parquet(target).agg(F.count("id"), F.countDistinct("id")).first()
    assert ids[0] == ids[1] > 0


def test_money_is_rounded_once(spark):
    texts = spark.createDataFrame([("0.0049999999999999999999",), ("0.005",), ("-0.005",), ("1e3",), ("99999999.995",), ("1,5",)], "t string")
    assert [str(r[0]) for r in texts.select(to_money(F.col("t"))).collect()] == ["0.00", "0.01", "-0.01", "1000.00", "None", "None"]
