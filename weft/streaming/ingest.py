"""Streaming ingest of uploaded lines into a table of fields.

New lines arrive as files of (line_id, file_id, line_no, line) rows. Each is
joined to the file catalog (a static table, broadcast when small), split on
its file's separator and appended to a Parquet table. The file sink records
every committed batch in its own log and the checkpoint records which input
files were consumed, so after any stop and restart each line is written
exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weft.session import fresh_path
from weft.sources.delimited import parse_catalog_lines
from weft.sources.tables import read_table
from weft.streaming.status import read_parquet_stream, table_files


def ingest_lines(spark: SparkSession, folder: str, pattern: str, files: DataFrame, out: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> None:
    """Run the ingest of line files in ``folder`` until the available input is consumed."""
    lines = read_parquet_stream(spark, folder, pattern, max_files_per_trigger)
    parsed = parse_catalog_lines(lines, files)
    query = (parsed.writeStream.format("parquet").outputMode("append")
             .option("path", out).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_text_lines_stream(spark: SparkSession, root: str) -> DataFrame:
    """Ingest all lines as a stream into a fields table; a restart adds nothing twice."""
    out, checkpoint = fresh_path(spark, "fields"), fresh_path(spark, "fields-ckpt")
    files = read_table(spark, root, "data_files")
    lines = table_files(spark, root, "text_lines")
    ingest_lines(spark, *lines, files, out, checkpoint)
    ingest_lines(spark, *lines, files, out, checkpoint)
    return spark.read.parquet(out).select("line_id", "file_id", "line_no", "fields")
