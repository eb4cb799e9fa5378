"""Outputs that a job can write again, without deleting what an earlier run wrote.

Each run fills a folder of its own below the output's path, and a small log names the runs
in order. Readers ask for the current run, so a new table takes the place of the old one at
once, when its run is recorded; a run that stops half-way is never seen. Removing the
folders of earlier runs is left to whoever owns the storage.

    write = lambda folder: run_sales_ingest(raw, folder)
    replace_output(spark, "warehouse/clean_sales", write)
    spark.read.parquet(current_output(spark, "warehouse/clean_sales"))
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F

Result = TypeVar("Result")
LOG_SCHEMA = "number bigint, run string, recorded_at timestamp"


def _latest(spark: SparkSession, path: str) -> Row | None:
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(f"{path}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return log.orderBy(F.desc("number"), F.desc("recorded_at"), F.desc("run")).first()


def current_output(spark: SparkSession, path: str) -> str:
    """The folder that holds the output's latest recorded run; an error if there is none."""
    path = path.rstrip("/")
    latest = _latest(spark, path)
    if latest is None:
        raise FileNotFoundError(f"no run has been recorded for the output {path}")
    return f"{path}/runs/{latest.run}"


def replace_output(spark: SparkSession, path: str, write: Callable[[str], Result]) -> Result:
    """Let ``write`` fill a new folder, then make it the current one at ``path``; returns what ``write`` does.

    ``write`` can be any job that takes the path it writes to. If it fails, readers keep
    getting the run before it. Of two runs at once, the one recorded last stays.
    """
    path, run = path.rstrip("/"), uuid.uuid4().hex
    result = write(f"{path}/runs/{run}")
    latest = _latest(spark, path)
    number = 1 if latest is None else latest.number + 1
    record = spark.range(1).select(F.lit(number).cast("bigint").alias("number"), F.lit(run).alias("run"), F.current_timestamp().alias("recorded_at"))
    record.write.mode("append").parquet(f"{path}/log")
    return result
