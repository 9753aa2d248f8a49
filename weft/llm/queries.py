"""The corpus operators applied to the tables of a folder, one job each."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from weft.llm.decontamination import find_leaks
from weft.llm.labelled import labelled_texts
from weft.llm.language_id import fit_languages
from weft.llm.main_text import extract_main_text
from weft.llm.manifest import prove_rows, record_digest
from weft.llm.near_duplicates import near_duplicate_classes
from weft.llm.neighbours import nearest_neighbours
from weft.llm.open_windows import pack_as_they_come
from weft.llm.packing import pack_documents
from weft.llm.phrases import collocations
from weft.llm.quality import fit_quality
from weft.llm.repeated_passages import remove_repeated_passages
from weft.llm.toxicity import fit_toxicity
from weft.sources.tables import read_table

# Labelled documents a classifier is fitted on, at most.
MAX_EXAMPLES = 10_000


def vocabulary_file() -> str:
    """The vocabulary under TOKENIZER_DIR that documents are tokenized with."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _held_out(parts: int, part: int) -> Column:
    """Documents kept aside to measure a model on: one part of several, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article of every web page."""
    pages = extract_main_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents, exact or reworded, one row for each document and item."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of every document; the document with the smallest id of a class is kept."""
    classes = near_duplicate_classes(read_table(spark, root, "documents"))
    return classes.select("doc_id", "n_shingles", "component_id",
                          F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words removed from every document as parts of repeated passages, and a digest of the words left."""
    left = remove_repeated_passages(read_table(spark, root, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[ \\t-\\r]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    return nearest_neighbours(read_table(spark, root, "embeddings"), lambda vec_id: vec_id % 20 == 0)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read_table(spark, root, "documents").withColumn("held_out", _held_out(4, 2))
    model = fit_languages(docs.where("not held_out"))
    return model.predict(docs.select("doc_id", "held_out", "text")).select("doc_id", "held_out", "lang_pred", "score")


def document_packing(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, root, "documents"), vocabulary_file())


def _scored(spark: SparkSession, root: str, label: str, fit, parts: int, part: int) -> DataFrame:
    docs = read_table(spark, root, "documents")
    examples = labelled_texts(docs, read_table(spark, root, "labels"), label, ~_held_out(parts, part), MAX_EXAMPLES)
    scored = fit(examples).score(docs.select("doc_id", _held_out(parts, part).alias("held_out"), "text"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labelled ones."""
    return _scored(spark, root, "quality", fit_quality, 3, 1)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labelled ones."""
    return _scored(spark, root, "toxic", fit_toxicity, 5, 0)


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Digests that prove every document unchanged, tried on texts of which a third arrive in lower case."""
    docs = read_table(spark, root, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.lit(False))
    leaf = record_digest(*fields, F.col("text"))
    proofs = prove_rows(docs.select("doc_id", "lang", leaf.alias("leaf"),
                                    F.when(changed, record_digest(*fields, lowered)).otherwise(leaf).alias("received")))
    return proofs.select("doc_id", "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))


def document_windows(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into windows of 2,048 tokens in one pass."""
    return pack_as_they_come(read_table(spark, root, "documents"), vocabulary_file())


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(read_table(spark, root, "documents"))
