"""A reseller's text files as a source of the fact: staged with file and line number, then loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.plans.warehouse import Warehouse, load_fact_step
from starmart.sources.extract import EXTRACT_FIELDS, judge_extract_lines
from starmart.sources.feeds import read_if_written

LINE = ["file_name", "line_number"]


def stage_extract(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Appends the valid lines to the staged extract lines, and quarantines the others with their reasons.

    A line of a file that was staged or quarantined before is left out. Returns all staged lines.
    """
    staged_path, quarantine_path = wh.staging_path("order_detail_extract"), wh.staging_path("extract_quarantine")
    for path in (staged_path, quarantine_path):
        known = read_if_written(wh.spark, path)
        lines = lines.join(known.select(*LINE), LINE, "left_anti") if known is not None else lines
    # Stored first: the lines are told from those staged before, to which they are then added.
    judged = judge_extract_lines(lines).where("not skipped").checkpoint()
    judged.where("reason is not null").select(*LINE, "reason", "raw_line").write.mode("append").parquet(quarantine_path)
    judged.where("reason is null").select(*LINE, *EXTRACT_FIELDS).write.mode("append").parquet(staged_path)
    return wh.spark.read.parquet(staged_path)


def load_extract_lines(wh: Warehouse, order_lines: DataFrame, headers: DataFrame, lines: DataFrame,
                       run: str | None = None) -> dict[str, int]:
    """Stages the files' lines and loads them into the fact together with the regular order lines.

    The fact's rows name the file and line they come from. Returns the load's counts.
    """
    staged = stage_extract(wh, lines)
    return load_fact_step(wh, order_lines.unionByName(staged, allowMissingColumns=True), headers, run=run)
