"""Landing stream: every topic message as a four-field row, no enrichment.

Reads the topic from the earliest offset, parses each message permissively
(unreadable messages become all-NULL rows, kept on purpose), appends each
non-empty micro-batch to the landing table and, optionally, prints the parsed
rows untruncated to the console. The landing table is separate from the
enriched table. If the table sink fails, the job stops with that error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.messages import parse_landing
from ..sources.feedback import read_feedback_stream
from . import runner


def landing_rows(stream: DataFrame) -> DataFrame:
    return parse_landing(stream)


def land_feedback(spark: SparkSession, source, target: str, checkpoint: str,
                  console: bool = True, trigger: dict | None = None,
                  max_files_per_trigger: int | None = None, timeout_s: float | None = None) -> None:
    """Run the landing stream from ``source`` into ``target``.

    ``checkpoint`` is a folder; the table and console sinks keep their
    progress in sub-folders of it. With the default ``availableNow``
    trigger the call returns once the backlog has landed.
    """
    rows = landing_rows(read_feedback_stream(spark, source, max_files_per_trigger))
    runner.fan_out(rows, target, checkpoint, preview=console, trigger=trigger, timeout_s=timeout_s)
