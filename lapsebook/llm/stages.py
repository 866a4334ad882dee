"""Run corpus stages sequentially, with checkpoints so that an interrupted run can resume."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lapsebook.frames import create_literal_df
from lapsebook.sources.scratch import scratch_scope
from lapsebook.sources.stored import CommitLog, StoredTable
from lapsebook.sources.tables import (
    Locations,
    compute_files_fingerprint,
    has_table,
    read_table,
)

Stage = tuple[str, Callable[[SparkSession, DataFrame, Locations], DataFrame]]

REPORT_SCHEMA = (
    "stage string, rows_in long, rows_out long, reused boolean, location string"
)


def publish_stages(
    spark: SparkSession, stages: Sequence[Stage], locations: Locations, output_dir: str
) -> DataFrame:
    """Write each stage's output under ``output_dir`` and report row counts and Parquet locations.

    Each output records its lineage. After an interrupted run, the next run reuses completed stages
    unless a documents or labels file has changed. After a successful run, the next run recomputes
    every stage. A stage's scratch files are deleted as soon as its output is written.
    """
    docs = read_table(spark, locations, "documents")
    sources = {"documents": docs}
    if has_table(spark, locations, "labels"):
        sources["labels"] = read_table(spark, locations, "labels")
    run_log = CommitLog(spark, f"{output_dir}/runs")
    lineage = f"run {run_log.last_number() + 1}: {compute_files_fingerprint(spark, locations, sources)}"

    report, rows_out = [], docs.count()
    for name, stage in stages:
        table = StoredTable(spark, f"{output_dir}/{name}")
        reused = table.notes.get("made_from") == lineage
        if not reused:
            with scratch_scope():
                table.replace(stage(spark, docs, locations), made_from=lineage)
        docs, lineage = table.read(), table.location
        rows_in, rows_out = rows_out, docs.count()
        counts = {"rows_in": rows_in, "rows_out": rows_out}
        report.append({"stage": name, **counts, "reused": reused, "location": lineage})
    run_log.record(stages=report)
    return create_literal_df(spark, report, REPORT_SCHEMA)
