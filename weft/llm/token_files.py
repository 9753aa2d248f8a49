"""Document lengths in flat token files that carry no index.

Such a file is a plain run of fixed-width little-endian token ids in which one id
ends each document. Files are cut into blocks that tasks scan independently, each
with one vectorised search for that id. A document that runs over blocks is put
together afterwards: a prefix scan over the blocks of a file tells each block
where the document open at its start began, and how many ended before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, Window, functions as F

from weft.llm.components import stored

_BLOCKS = "path string, block long, first long, size long, total long"
_SCANNED = "path string, block long, total long, ends array<long>"


def document_lengths(files: DataFrame, end_id: int, path_col: str = "path", token_bytes: int = 2,
                     block_bytes: int = 16 << 20) -> DataFrame:
    """Length of every document in the token files named by ``path_col``.

    Paths are URIs of a store that Arrow reads (file, s3, gs, hdfs) or local paths.
    Returns path, document (number in its file, from 0), start (tokens before it),
    n_tokens (without the ending id) and complete, which is false for tokens that
    no ending id follows.

    Two ending ids in a row enclose an empty document. Null paths and empty files
    have no documents, and a path named twice counts once. A file that is no whole
    number of tokens is an error. No paths give no rows.
    """
    step = block_bytes // token_bytes

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, name = _store(path)
                size, odd = divmod(store.get_file_info(name).size, token_bytes)
                if odd:
                    raise ValueError(f"{path} does not hold a whole number of {token_bytes}-byte tokens")
                rows = [(path, i // step, i, min(step, size - i), size) for i in range(0, size, step)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                                     ["path", "block", "first", "size", "total"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, name = _store(row["path"])
                with store.open_input_file(name) as file:
                    data = file.read_at(row["size"] * token_bytes, row["first"] * token_bytes)
                ids = np.frombuffer(data, f"<u{token_bytes}")
                ends = np.flatnonzero(ids == end_id) + row["first"]
                if row["first"] + len(ids) == row["total"] and ids[-1] != end_id:
                    ends = np.append(ends, row["total"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["path"]]), pa.array([row["block"]]), pa.array([row["total"]]),
                     pa.array([ends], pa.list_(pa.int64()))], ["path", "block", "total", "ends"])

    paths = files.select(F.col(path_col).alias("path")).where("path is not null").distinct()
    scanned = stored(paths.mapInArrow(blocks, _BLOCKS).repartition("path", "block").mapInArrow(scan, _SCANNED), "ends")
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = scanned.select("path", "block", F.size("ends").alias("n"), F.element_at(
        F.when(F.size("ends") > 0, F.col("ends")), -1).alias("last")).select(
        "path", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.last("last", ignorenulls=True).over(earlier) + 1, F.lit(0)).alias("open"))
    ended = scanned.join(carried, ["path", "block"]).select(
        "path", "total", "before", "open", "ends", F.posexplode("ends").alias("i", "end"))
    start = F.when(F.col("i") == 0, F.col("open")).otherwise(F.get("ends", F.col("i") - 1) + 1)
    return ended.select("path", (F.col("before") + F.col("i")).alias("document"), start.alias("start"),
                        (F.col("end") - start).alias("n_tokens"), (F.col("end") < F.col("total")).alias("complete"))


def _store(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(path)
