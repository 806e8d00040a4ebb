"""Corpus preparation: drop toxic and repeated documents, mask live secrets, pack what is left.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; all but
the last return the columns of ``documents``.  Between stages the documents are
written as Parquet and read back, so a stage that fails is repeated alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm import credentials, jobs, simhash, toxicity
from lodgeflow.llm.staging import read_table, stage, whole_text


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones, scores below one half.

    Null and empty texts are scored like texts without a telling word, and stay.
    """
    model = jobs.toxicity_model(spark, docs, tables_dir)
    return toxicity.score_documents(docs, model, score="_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group.

    Rows that share an id count as one document, which goes only if each of them
    repeats another document.  Rows without an id stay.
    """
    groups = simhash.near_duplicate_groups(docs, shingle_words=4)
    repeats = groups.groupBy("doc_id").agg(F.every(F.col("doc_id") != F.col("component_id")).alias("gone"))
    return docs.join(repeats.where("gone").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with live-looking credentials masked where they stand and ``n_chars`` measured again.

    Every row is masked by what is found in it, so ids may repeat or be null.
    Null and empty texts stay as they are.
    """
    # Documents travel as one column, so that none of theirs can clash with another.
    rows = stage(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "secrets-rows")
    texts = rows.select(F.col("row").alias("doc_id"), "document.text", "document.source", "document.lang")
    found = jobs.document_credentials(texts).where(F.size("live_places") > 0)
    joined = rows.join(found.select(F.col("doc_id").alias("row"), "live_places"), "row", "left")
    changed, text = F.col("live_places").isNotNull(), F.col("document.text")
    masked = joined.withColumn("masked", F.when(changed, credentials.redact(whole_text(text), F.col("live_places"))).otherwise(text))
    values = {
        "text": F.col("masked"),
        "n_chars": F.when(changed, F.char_length("masked").cast("long")).otherwise(F.col("document.n_chars")),
    }
    return masked.select(*[values.get(name, F.col(f"document.`{name}`")).alias(name) for name in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' ids in sequences of at most 4,096, one row per piece; null and empty texts give their end id alone."""
    return jobs.packed_pieces(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_similar),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, tables_dir), name)
    return docs
