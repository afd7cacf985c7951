"""retailflow: sales and customer-feedback data jobs on Apache Spark.

The package cleans and loads sales exports, validates, archives and streams
feedback events, enriches comments with language detection, table-backed
translation and lexicon sentiment, and checks the stored tables with
declarative quality suites. Every job is a chain of DataFrame transforms so
Catalyst plans it and the work scales with the cluster.

Layout:
    functions/  Column-level helpers (parsing, normalising, labelling).
    operators/  DataFrame -> DataFrame transforms (validation, enrichment, quality).
    sources/    Readers for exports, topics, archives and JDBC queries.
    sinks/      Writers for tables, the raw archive and the topic.
    streaming/  Structured Streaming jobs (landing, enrichment, dedupe, volume).
    plans/      Ready-to-run jobs over a folder of tables: f(spark, tables_dir).
"""

__version__ = "0.1.0"
