"""Turns raw documents into packed training sequences, one stage after another.

``run(spark, folder)`` reads ``documents`` from a folder of Parquet tables. Each stage is written to the
shared folder and read back before the next, so a lost executor repeats at most one stage. All stages
but the last return documents with their own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portwise.llm.components import prepare_workers, stored
from portwise.llm.language import (
    UNFAMILIAR, UNKNOWN, fit_languages, is_held_out, labelled_texts, least_familiar_score, predict_language,
)
from portwise.llm.near_duplicates import near_duplicates
from portwise.llm.queries import pack_documents
from portwise.llm.repetition import repetition_rules
from portwise.llm.secrets import learn_secrets, redact_secrets


def drop_repetitive(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents with almost no words or with too much repetition."""
    prepare_workers(spark)
    return docs.where(repetition_rules(F.col("text"))["kept"])


def drop_unknown_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents whose text is in none of the labelled languages."""
    prepare_workers(spark)
    held_out = is_held_out(F.col("doc_id"))
    model = fit_languages(labelled_texts(docs, "doc_id", "text", "lang", ~held_out))
    if not model.languages:  # nothing to tell languages apart by
        return docs
    least = least_familiar_score(labelled_texts(docs, "doc_id", "text", "lang", held_out), model)
    found = predict_language(F.col("text"), model)
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), found.alias("found"))
    return rows.where(
        (F.col("found.lang_pred") != UNKNOWN) & (F.col("found.score") >= least) & (F.col("found.score") > UNFAMILIAR)
    ).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the first document of each group of near copies."""
    prepare_workers(spark)
    copies = near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces secrets inside the texts and brings ``n_chars`` up to date."""
    prepare_workers(spark)
    clean = docs.withColumn("text", redact_secrets(F.col("text"), learn_secrets(docs)))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places all documents in as few training sequences as possible."""
    prepare_workers(spark)
    return pack_documents(docs)


STAGES = [
    ("quality rules", drop_repetitive),
    ("language identification", drop_unknown_language),
    ("near duplicates", drop_near_duplicates),
    ("secret scan", remove_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of all documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
