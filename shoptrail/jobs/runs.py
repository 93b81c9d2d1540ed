"""Resume an interrupted job, reusing only the tables completed by the same run."""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shoptrail.concurrency import run_concurrently
from shoptrail.sources.files import SUCCESS_MARKER, Folder

logger = logging.getLogger(__name__)

# The marker file is stored in the table's directory, so overwriting the table also removes the marker.
_RUN_MARKER = "_RUN"


@dataclass(frozen=True)
class Run:
    """A logical run of a job, which may span multiple attempts."""

    spark: SparkSession
    run_id: str

    @classmethod
    def begin(
        cls,
        spark: SparkSession,
        job: str,
        inputs: Sequence[str],
        output_dir: str,
        resume: bool,
    ) -> "Run":
        """Resume the last run in ``output_dir`` if ``resume`` is set and the job and inputs match, or record a new run.

        Inputs match if their paths and their files' names, sizes and modification times are unchanged. An input that
        has since been archived does not prevent resuming.
        """
        runs_folder = Folder(spark, f"{output_dir}/runs")
        run_files = [name for name in runs_folder.names() if name.endswith(".json")]
        checksums = run_concurrently(
            spark, [partial(_input_checksum, spark, path) for path in inputs]
        )
        if resume and run_files:
            last_run = json.loads(runs_folder.read_text(run_files[-1]))
            unchanged = all(
                current in (None, previous)
                for current, previous in zip(checksums, last_run["versions"])
            )
            if unchanged and (last_run["job"], last_run["inputs"]) == (
                job,
                list(inputs),
            ):
                return cls(spark, last_run["run_id"])
            logger.warning(
                "Starting afresh, since the last run in %s was of another job or other inputs",
                output_dir,
            )
        record = {
            "run_id": uuid4().hex,
            "job": job,
            "inputs": list(inputs),
            "versions": checksums,
        }
        run_number = int(run_files[-1].removesuffix(".json")) + 1 if run_files else 1
        runs_folder.add_text(f"{run_number:08d}.json", json.dumps(record))
        return cls(spark, record["run_id"])

    def once(
        self, tables: Sequence[str], write_fn: Callable[[], object], **settings: object
    ) -> None:
        """Call ``write_fn`` to overwrite the tables, unless this run has completed them all with these settings."""
        marker = json.dumps({"run_id": self.run_id, **settings}, sort_keys=True)
        folders = [Folder(self.spark, table) for table in tables]
        if all(
            f.has(SUCCESS_MARKER)
            and f.has(_RUN_MARKER)
            and f.read_text(_RUN_MARKER) == marker
            for f in folders
        ):
            logger.info("Reusing %s", ", ".join(tables))
            return
        write_fn()
        for folder in folders:
            folder.add_text(_RUN_MARKER, marker)


def _input_checksum(spark: SparkSession, path: str) -> int | None:
    """Hash file paths, sizes and modification times without opening the files. Returns None if ``path`` is missing."""
    try:
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(path)
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return (
        files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[
            0
        ]
        or 0
    )
