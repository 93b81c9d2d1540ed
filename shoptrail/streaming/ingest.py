"""Streaming ingestion and validation of raw log lines."""

from pyspark.sql import DataFrame

from shoptrail.operators.lines import LOG_HEADER, parse_log_lines, find_rejected_lines
from shoptrail.schemas import LOG_RECORD_SCHEMA, USER_LOG_SCHEMA
from shoptrail.streaming.runner import StreamingJob, start


def stream_ingest_log(
    lines: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingJob:
    """Append valid lines to ``table`` as typed rows, and invalid lines to ``quarantine`` with a rejection reason.

    Spark's file sink commits each micro-batch exactly once, so a restart neither loses nor duplicates lines.
    """
    outputs = {
        "table": parse_log_lines(lines),
        "quarantine": find_rejected_lines(lines, LOG_RECORD_SCHEMA, LOG_HEADER),
    }
    queries = [
        start(
            lines.sparkSession,
            df.writeStream.format("parquet").option("path", f"{output_dir}/{name}"),
            f"{output_dir}/checkpoint/{name}",
            interval,
        )
        for name, df in outputs.items()
    ]
    return StreamingJob(
        queries,
        lambda: lines.sparkSession.read.schema(USER_LOG_SCHEMA).parquet(
            f"{output_dir}/table"
        ),
    )
