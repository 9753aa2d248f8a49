"""UTF-16 and UTF-32 files, whose line breaks are not single bytes, read in byte ranges."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, functions as F


def _wide_codec(name: str, head: bytes) -> tuple[str, int]:
    """Codec with its byte order, and the length of the byte order mark; without one it is big-endian."""
    if name.endswith(("le", "be")):
        return name, 0
    width = 2 if name == "utf-16" else 4
    if head[:width] == "\ufeff".encode(f"{name}-le"):
        return f"{name}-le", width
    return f"{name}-be", width if head[:width] == "\ufeff".encode(f"{name}-be") else 0


def _lines_in_range(file: pa.NativeFile, size: int, start: int, end: int, name: str) -> list[str]:
    """Lines that begin in a byte range of a file; the last one is read to its end."""
    codec, mark = _wide_codec(name, file.read_at(min(4, size), 0))
    width = 2 if codec.startswith("utf-16") else 4
    unit = np.dtype(f"{'<' if codec.endswith('le') else '>'}u{width}")
    start = max(start, mark)
    if start >= end:
        return []
    first = max(start - width, mark)
    data = file.read_at(end - first, first)
    units = np.frombuffer(data, unit, len(data) // width)
    begins = np.zeros(len(units), bool)
    begins[1:] = (units[:-1] == 10) | ((units[:-1] == 13) & (units[1:] != 10))
    begins[0] = first == start
    found = np.flatnonzero(begins)
    if not len(found):
        return []
    data = data[found[0] * width:]
    # The last line ends at the first break from the range's last character on.
    at = first + found[0] * width + len(data)
    tail, searched, ended_by = data[-width:], len(data) - width, None
    while True:
        units = np.frombuffer(tail, unit, len(tail) // width)
        breaks = np.flatnonzero(np.isin(units, (10, 13)))
        if len(breaks):
            data, ended_by = data[:searched + breaks[0] * width], units[breaks[0]]
            break
        if at >= size:
            break
        tail, searched = file.read_at(min(1 << 20, size - at), at), len(data)
        data, at = data + tail, at + len(tail)
    text = data.decode(codec, "replace")
    if ended_by == 10 and text.endswith("\r"):
        text = text[:-1]
    return re.split("\r\n|\r|\n", text)


def read_wide_text(spark: SparkSession, path: str, charset: str, range_bytes: int = 1 << 25) -> DataFrame:
    """Lines (``line``) of UTF-16 or UTF-32 files, each read by one task per ``range_bytes``.

    Lines end in \\n, \\r\\n or \\r; a final line break does not start another line. A
    range gives the lines that begin in it, so a file has the same lines however it is
    cut. ``range_bytes`` must be a multiple of four. Paths are those of stores that Arrow
    reads (file, hdfs, s3, gs).
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "length")
    ranges = files.select("path", "length", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, name = pyarrow.fs.FileSystem.from_uri(row["path"])
                with store.open_input_file(name) as file:
                    lines = _lines_in_range(file, row["length"], row["start"], min(row["start"] + range_bytes, row["length"]), charset)
                yield pa.RecordBatch.from_arrays([pa.array(lines, pa.string())], ["line"])

    return ranges.repartition("path", "start").mapInArrow(read, "line string")
