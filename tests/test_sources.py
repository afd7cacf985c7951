"""Readers and writers on files and an in-process database built here."""

from __future__ import annotations

from retailflow.operators import counts
from retailflow.sources.jdbc import read_query


class RecordingReader:
    """Stands in for Spark's reader and keeps the options, since no database may run in tests."""

    def __init__(self):
        self.options_set = {}

    @property
    def read(self):
        return self

    def format(self, name):
        return self.option("format", name)

    def option(self, key, value):
        self.options_set[key] = value
        return self

    def options(self, **values):
        self.options_set |= values
        return self

    def load(self):
        return self.options_set


def test_jdbc_options():
    assert read_query(RecordingReader(), "jdbc:x", sql="SELECT 1", properties={"driver": "d"}) == {
        "format": "jdbc", "url": "jdbc:x", "driver": "d", "query": "SELECT 1"}
    split = read_query(RecordingReader(), "jdbc:x", table="t", partition_column="id", lower_bound=1, upper_bound=9)
    assert split["dbtable"] == "t" and split["numPartitions"] == "8" and split["upperBound"] == "9"


def test_table_counts_fold_without_join(spark):
    sales = spark.createDataFrame([(None, 1), ("2025-01-01", 0)], "sale_date string, quantity int")
    fb = spark.createDataFrame([(None, None), ("2025-01-01", ""), ("2025-01-02", " ")],
                               "feedback_date string, comment string")
    row = counts.daily_counts(sales, fb).first().asDict()
    assert row == {"sales_count": 2, "feedback_count": 3, "null_sale_date": 1, "bad_quantity": 1,
                   "null_feedback_date": 1, "null_comment": 2}
    assert counts.table_counts(sales.limit(0), fb).first().asDict() == {"sales_count": 0, "feedback_count": 3}
    assert "Join" not in counts.daily_counts(sales, fb)._jdf.queryExecution().optimizedPlan().toString()
