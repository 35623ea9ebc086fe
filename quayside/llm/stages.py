"""Run a pipeline of stages over `documents`, each reading the materialized output of the previous stage."""

import argparse
import json
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from quayside.filesystem import Location
from quayside.llm.corpus import read_table, store
from quayside.scratch import frees_scratch
from quayside.session import build_session

StageFunction = Callable[[SparkSession, DataFrame, str], DataFrame]
Stages = Sequence[tuple[str, StageFunction]]


class StageResult(NamedTuple):
    """The input and output paths and row counts of a completed stage."""

    stage: str
    source: str
    result: str
    rows_in: int
    rows_out: int


@frees_scratch
def run_through(spark: SparkSession, stages: Stages, tables: str) -> DataFrame:
    """Run all stages and return the final result. Each intermediate result is deleted once the next is written."""
    if not stages:
        return read_table(spark, tables, "documents")
    _, last_stage = stages[-1]
    return store(last_stage(spark, run_through(spark, stages[:-1], tables), tables))


def run_resumably(
    spark: SparkSession, stages: Stages, tables: str, output_dir: str
) -> list[StageResult]:
    """Checkpoint each stage's result under `output_dir`, skipping stages that a previous run completed there.

    Each attempt writes to its own folder, which is committed once the manifest `<stage>.json` references it.
    A manifest with a different source raises `ValueError`. Sources are compared by path, so use a new
    `output_dir` when the table contents or a stage's settings change.
    """
    stage_results, source = [], (Location(spark, tables) / "documents.parquet").uri
    for name, stage in stages:
        manifest = Location(spark, output_dir) / f"{name}.json"
        if not manifest.exists():
            result = (Location(spark, output_dir) / f"{name}-{uuid.uuid4().hex}").uri
            _write_stage(spark, stage, tables, source, result)
            row_counts = (spark.read.parquet(path).count() for path in (source, result))
            manifest.create(
                json.dumps(
                    StageResult(name, source, result, *row_counts)._asdict()
                ).encode()
            )
        stage_result = StageResult(**json.loads(manifest.read_text()))
        if stage_result.source != source:
            raise ValueError(
                f"Stage {name} in {output_dir} was made from {stage_result.source}, not from {source}."
            )
        stage_results.append(stage_result)
        source = stage_result.result
    return stage_results


def main(stages: Stages, argv: Sequence[str] | None = None) -> None:
    """Call `run_resumably` with command-line arguments and print how many documents each stage kept."""
    parser = argparse.ArgumentParser(
        description=f"Run the stages {', '.join(name for name, _ in stages)}."
    )
    parser.add_argument(
        "--tables",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the results; name it again to resume",
    )
    parser.add_argument("--spark-master", help="leave out under spark-submit")
    args = parser.parse_args(argv)
    for stage_result in run_resumably(
        build_session(args.spark_master), stages, args.tables, args.output
    ):
        print(
            f"{stage_result.stage}: kept {stage_result.rows_out} of {stage_result.rows_in} in {stage_result.result}"
        )


@frees_scratch
def _write_stage(
    spark: SparkSession, stage: StageFunction, tables: str, source: str, result: str
) -> None:
    stage(spark, spark.read.parquet(source), tables).write.parquet(result)
