"""Session-level helpers: where jobs may write, and how they log what they did."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger("tabular_prep")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Work tables and reliable checkpoints go there, because a machine-local
    temporary folder does not survive the loss of an executor.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            sc.setCheckpointDir(found)
            found = sc.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return found.rstrip("/")


def new_work_path(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing path under the shared folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


class Report(dict):
    """Named figures a job computed along the way (row counts, class sizes...).

    Jobs fill one when the caller passes it and also log every entry, so the
    numbers reach the job log even when nobody asked for them.
    """

    def put(self, name: str, value) -> None:
        self[name] = value
        log.info("%s = %s", name, value)


def report_to(report: Report | None) -> Report:
    return report if report is not None else Report()
