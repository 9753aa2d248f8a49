"""Labelled texts for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, learn_from: Column, max_rows: int,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns text and label (0 or 1) of at most ``max_rows`` labelled documents.

    ``learn_from`` is a condition on ``id_col`` that rows to learn from must meet.
    If there are more, those whose hashed id comes first are taken, so the choice
    neither depends on the order of rows nor changes between runs. Null ids and
    labels are left out; an id labelled twice counts as 1 if any label is 1. The
    chosen ids, at most ``max_rows``, are broadcast, so no text is shuffled.
    """
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where(
        F.col("id").isNotNull() & F.col("label").isNotNull()).groupBy("id").agg(F.max("label").cast("double").alias("label"))
        .withColumnRenamed("id", id_col).where(learn_from).withColumnRenamed(id_col, "id")
        .orderBy(F.xxhash64("id"), "id").limit(max_rows))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.join(F.broadcast(chosen), "id").select("text", "label")
