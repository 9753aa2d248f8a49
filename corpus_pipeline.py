"""From raw documents to packed training sequences.

``run(spark, folder)`` takes the documents of a folder through all stages. Every
stage reads what the one before it kept, written as Parquet. All but the last
return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from weft.llm.components import stored
from weft.llm.decontamination import find_leaks
from weft.llm.labelled import labelled_texts
from weft.llm.near_duplicates import near_duplicate_classes
from weft.llm.packing import pack_documents
from weft.llm.queries import MAX_EXAMPLES, vocabulary_file
from weft.llm.repeated_passages import remove_repeated_passages
from weft.llm.toxicity import fit_toxicity
from weft.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    examples = labelled_texts(docs, read_table(spark, root, "labels"), "toxic", F.lit(True), MAX_EXAMPLES)
    return fit_toxicity(examples).score(docs, score_col="toxicity").where("toxicity < 0.5").drop("toxicity")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each class of near duplicates, and one of repeated rows."""
    dropped = (near_duplicate_classes(docs).where("doc_id is not null").groupBy("doc_id")
               .agg(F.every(F.col("doc_id") != F.col("component_id")).alias("copy")).where("copy").select("doc_id"))
    return (docs.join(dropped, "doc_id", "left_anti").withColumn("text_hash", F.xxhash64("text"))
            .dropDuplicates(["doc_id", "text_hash"]).select(docs.columns))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that several documents share out of the texts; every document stays."""
    return (remove_repeated_passages(docs).select(docs.columns)
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)))


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    leaks = find_leaks(docs, read_table(spark, root, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents into sequences of 1,024 tokens."""
    return pack_documents(docs, vocabulary_file())


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("benchmark leaks", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Take the documents table of a folder through all stages."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
