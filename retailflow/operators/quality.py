"""Declarative data-quality rules compiled to one Spark aggregation per table.

A suite is a named list of rules. ``run_suite`` evaluates all of a suite's
rules in a single ``agg`` over the table (one scan, partial aggregation on
every partition) and returns one result row per rule:

    suite, expectation, column, severity, element_count, missing_count,
    unexpected_count, success

Existence rules are answered from the schema without a scan. A rule on a
column the table lacks yields a failed row instead of an error. Suites can
be declared in code or loaded from JSON.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXIST = "expect_column_to_exist"
NOT_NULL = "expect_column_values_to_not_be_null"
BETWEEN = "expect_column_values_to_be_between"
IN_SET = "expect_column_values_to_be_in_set"

RESULT_COLUMNS = ("suite", "expectation", "column", "severity", "element_count",
                  "missing_count", "unexpected_count", "success")
STORE_KEY_FORMAT = "%Y%m%dT%H%M%S.%fZ"


@dataclass(frozen=True)
class Rule:
    expectation: str
    column: str
    min_value: float | None = None
    max_value: float | None = None
    value_set: tuple[str, ...] | None = None
    severity: str = "critical"


def expect_column_exists(column: str, severity: str = "critical") -> Rule:
    return Rule(EXIST, column, severity=severity)


def expect_not_null(column: str, severity: str = "critical") -> Rule:
    return Rule(NOT_NULL, column, severity=severity)


def expect_between(column: str, min_value: float | None = None, max_value: float | None = None,
                   severity: str = "critical") -> Rule:
    """Non-NULL values within [min_value, max_value] (inclusive, open ends allowed)."""
    return Rule(BETWEEN, column, min_value=min_value, max_value=max_value, severity=severity)


def expect_in_set(column: str, values, severity: str = "critical") -> Rule:
    """Non-NULL values in ``values`` (exact, case-sensitive)."""
    return Rule(IN_SET, column, value_set=tuple(values), severity=severity)


@dataclass(frozen=True)
class Suite:
    name: str
    rules: tuple[Rule, ...] = field(default_factory=tuple)

    @staticmethod
    def from_json(text: str) -> "Suite":
        """Load a suite from ``{"name": ..., "expectations": [{"type", "kwargs", "severity"}]}``.

        The older key names ``expectation_suite_name`` and ``expectation_type``
        are accepted too; other keys (ids, meta, notes) are ignored.
        """
        doc = json.loads(text)
        rules = []
        for e in doc.get("expectations", []):
            kw = e.get("kwargs", {})
            vs = kw.get("value_set")
            kind = e.get("type") or e.get("expectation_type")
            rules.append(Rule(kind, kw["column"], kw.get("min_value"), kw.get("max_value"),
                              tuple(vs) if vs is not None else None, e.get("severity", "critical")))
        return Suite(doc.get("name") or doc.get("expectation_suite_name"), tuple(rules))


# Quality suites of the sales and feedback tables.
SALES_SUITE = Suite("sales_suite", (
    expect_column_exists("sale_date"),
    expect_not_null("sale_date"),
    expect_between("quantity", min_value=1),
    expect_between("total_amount", min_value=0),
))
FEEDBACK_SUITE = Suite("feedback_suite", (
    expect_column_exists("campaign_id"),
    expect_not_null("campaign_id"),
    expect_in_set("sentiment_label", ("positive", "neutral", "negative")),
))


def _unexpected(rule: Rule, c: Column) -> Column:
    if rule.expectation == NOT_NULL:
        return c.isNull()
    if rule.expectation == BETWEEN:
        inside = F.lit(True)
        if rule.min_value is not None:
            inside = inside & (c >= F.lit(rule.min_value))
        if rule.max_value is not None:
            inside = inside & (c <= F.lit(rule.max_value))
        return c.isNotNull() & ~inside
    if rule.expectation == IN_SET:
        return c.isNotNull() & ~c.isin(*rule.value_set)
    raise ValueError(f"unknown expectation {rule.expectation}")


def run_suite(df: DataFrame, suite: Suite) -> DataFrame:
    """Evaluate every rule of ``suite`` on ``df`` in one aggregation."""
    present = set(df.columns)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, rule in enumerate(suite.rules):
        if rule.expectation != EXIST and rule.column in present:
            c = F.col(f"`{rule.column}`")
            aggs.append(F.count_if(c.isNull()).alias(f"_m{i}"))
            aggs.append(F.count_if(_unexpected(rule, c)).alias(f"_u{i}"))
    counts = df.agg(*aggs)
    rows = []
    for i, rule in enumerate(suite.rules):
        base = [F.lit(suite.name).alias("suite"), F.lit(rule.expectation).alias("expectation"),
                F.lit(rule.column).alias("column"), F.lit(rule.severity).alias("severity")]
        if rule.expectation == EXIST:
            nums = [F.lit(None).cast("long")] * 3 + [F.lit(rule.column in present)]
        elif rule.column not in present:
            nums = [F.col("_rows"), F.lit(None).cast("long"), F.lit(None).cast("long"), F.lit(False)]
        else:
            nums = [F.col("_rows"), F.col(f"_m{i}"), F.col(f"_u{i}"), F.col(f"_u{i}") == 0]
        names = ("element_count", "missing_count", "unexpected_count", "success")
        rows.append(F.struct(*base, *[n.alias(a) for n, a in zip(nums, names)]))
    return counts.select(F.inline(F.array(*rows))).select(*RESULT_COLUMNS)


def run_checkpoint(pairs: list[tuple[DataFrame, Suite]]) -> DataFrame:
    """Results of every (table, suite) pair; a failing suite does not stop the next."""
    results = [run_suite(df, suite) for df, suite in pairs]
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def store_results(results: DataFrame, target: str, run_name: str = "manual_run",
                  run_time: datetime | None = None, batch: str = "batch") -> datetime:
    """Append rule results to the results store, keyed by suite, run name,
    run time and batch. The store key carries the run time as
    ``yyyyMMdd'T'HHmmss.SSSSSS'Z'`` (UTC). Returns the run time used."""
    run_time = run_time or datetime.now(timezone.utc)
    key = run_time.astimezone(timezone.utc).strftime(STORE_KEY_FORMAT)
    (results.withColumn("run_name", F.lit(run_name))
     .withColumn("run_time", F.lit(run_time).cast("timestamp"))
     .withColumn("run_key", F.lit(key))
     .withColumn("batch", F.lit(batch))
     .write.mode("append").partitionBy("suite", "run_name", "run_key").parquet(target))
    return run_time


def suite_outcomes(results: DataFrame) -> DataFrame:
    """Per suite (and run, when present): rule count, failed rules, success."""
    keys = [c for c in ("suite", "run_name", "batch", "run_time") if c in results.columns]
    return (results.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("rules"), F.count_if(~F.col("success")).alias("failed_rules"))
            .withColumn("success", F.col("failed_rules") == 0))


def validation_report(stored: DataFrame) -> DataFrame:
    """Summary of stored runs per suite and run: rules, failures, unexpected
    rows, outcome and the failed rules as sorted 'expectation:column' texts."""
    failed = F.when(~F.col("success"), F.concat_ws(":", "expectation", "column"))
    return (stored.groupBy("suite", "run_name", "run_time")
            .agg(F.count(F.lit(1)).alias("rules"),
                 F.count_if(~F.col("success")).alias("failed_rules"),
                 F.coalesce(F.sum("unexpected_count"), F.lit(0)).cast("long").alias("unexpected_rows"),
                 F.sort_array(F.collect_list(failed)).alias("failed_expectations"))
            .withColumn("success", F.col("failed_rules") == 0)
            .select("suite", "run_name", "run_time", "rules", "failed_rules", "unexpected_rows",
                    "success", "failed_expectations"))


class QualityFailure(RuntimeError):
    """Raised by a checkpoint run asked to fail when a suite fails."""
