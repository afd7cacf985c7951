"""Detection and removal of benchmark text in training documents.

A window is ten consecutive words of a benchmark item. The hashes of all windows
mark a bitmap of fixed size that every task gets, and each document's own windows
are tested against it where they lie. The few that pass are compared with the
benchmark's windows word for word. Everything runs as built-in Spark functions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.sieve import may_hold, sieve
from retailflow.llm.storage import stored
from retailflow.sources.tables import read_table

#: What separates words, once A-Z is lower-cased: all of ASCII but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def normalised_words(text: Column) -> Column:
    """Words of a text: digits, letters and whatever is not ASCII; only A-Z is lower-cased."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    return F.filter(F.split(F.coalesce(lowered, F.lit("")), SEPARATORS), lambda word: word != "")


def _starts(words: Column, length: Column) -> Column:
    return F.when(F.size(words) >= length, F.sequence(F.lit(0), F.size(words) - length)).otherwise(F.array().cast("array<int>"))


def benchmark_windows(benchmark: DataFrame, length: int) -> DataFrame:
    """The windows of (item_id, text): n (words), window (their text) and the items
    that hold it. An item with fewer words than ``length`` is one window."""
    words = benchmark.select("item_id", normalised_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    words = words.withColumn("n", F.least(F.size("words"), F.lit(length)))
    windows = words.select("item_id", "n", F.explode(F.transform(
        _starts(F.col("words"), F.col("n")), lambda i: F.slice("words", i + 1, F.col("n")))).alias("window"))
    return windows.groupBy("n", "window").agg(F.collect_set("item_id").alias("items"))


def _digests(windows: DataFrame) -> DataFrame:
    """Two hashes of each window: of its first and last word, and of all of it."""
    return windows.select(F.explode(F.array(
        F.xxhash64(F.get("window", F.lit(0)), F.element_at("window", -1)), F.xxhash64("window"))).alias("digest"))


def _find(documents: DataFrame, benchmark: DataFrame, length: int, carried: Column) -> DataFrame:
    """Scan each document; ``carried`` is what stays of it, as the column ``document``."""
    windows = stored(benchmark_windows(benchmark, length), "benchmark_windows")
    lengths = [row.n for row in windows.select("n").distinct().collect()]  # at most ``length`` values
    words = documents.select(carried.alias("document"), normalised_words(F.col("text")).alias("words"),
                             sieve(_digests(windows)).alias("bitmap"))

    def candidates(n: int) -> Column:
        # The first and last word rule out most windows before the rest is hashed.
        starts = F.filter(_starts(F.col("words"), F.lit(n)), lambda i: may_hold(
            F.col("bitmap"), F.xxhash64(F.get("words", i), F.get("words", i + n - 1))) & may_hold(
            F.col("bitmap"), F.xxhash64(F.slice("words", i + 1, n))))
        return F.transform(starts, lambda i: F.struct(
            i.alias("start"), F.lit(n).alias("n"), F.slice("words", i + 1, n).alias("window")))

    none = F.array().cast("array<struct<start:int,n:int,window:array<string>>>")
    scanned = stored(words.select("document", F.monotonically_increasing_id().alias("row"), F.size("words").alias("n_words"),
                                  F.concat(none, *map(candidates, lengths)).alias("candidates")), "benchmark_candidates")
    hits = scanned.where(F.size("candidates") > 0).select("row", F.inline("candidates")).join(windows, ["n", "window"])
    found = hits.groupBy("row").agg(
        F.array_sort(F.collect_set(F.struct("start", "n"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    # Stored, so that the join knows its size: with few hits, no document is shuffled.
    found = stored(found, "benchmark_hits")
    return scanned.select("document", "row", "n_words").join(found, "row", "left").drop("row")


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """Where the documents of (doc_id, text) hold windows of ``benchmark`` (item_id, text).

    Returns per row doc_id, n_words, spans (start and n of each window found, in
    words) and items (the item_ids whose windows occur). Null and empty texts have no
    words, on both sides. Rows without a doc_id, or with the same one, are documents of
    their own; other columns are ignored. An empty benchmark finds nothing.
    """
    found = _find(documents, benchmark, length, F.struct("doc_id"))
    return found.select("document.doc_id", "n_words", "spans", "items")


def words_hit(spans: Column) -> Column:
    """How many words lie in any of the spans, which are sorted by start."""
    def add(state: Column, span: Column) -> Column:
        end = span["start"] + span["n"]
        return F.struct(F.greatest(state["end"], end).alias("end"),
                        (state["hit"] + F.greatest(F.lit(0), end - F.greatest(state["end"], span["start"]))).alias("hit"))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("hit"))
    return F.coalesce(F.aggregate(spans, start, add, lambda state: state["hit"]), F.lit(0)).cast("long")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """The documents that hold no window of the benchmark, with all their columns."""
    return _find(documents, benchmark, length, F.struct("*")).where("spans IS NULL").select("document.*")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    found = find_benchmark_text(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.transform(F.coalesce("items", F.array().cast("array<long>")), lambda i: i.cast("string")))
    return found.select("doc_id", F.col("n_words").cast("long").alias("n_words"), words_hit(F.col("spans")).alias("n_hit"),
                        F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        F.col("spans").isNotNull().alias("contaminated"))
