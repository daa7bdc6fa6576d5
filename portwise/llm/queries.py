"""Corpus queries: each takes a session and a folder of Parquet tables and covers whole tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portwise.llm import personal_data as pii
from portwise.llm import secrets
from portwise.llm.collocations import collocations
from portwise.llm.components import prepare_workers
from portwise.llm.exact_copies import exact_copies
from portwise.llm.language import identify_languages
from portwise.llm.near_duplicates import near_duplicates
from portwise.llm.packing import MAX_TOKENS, pack
from portwise.llm.periodic_runs import periodic_runs
from portwise.llm.personal_data import find_personal_data
from portwise.llm.repetition import repetition_rules
from portwise.llm.sentence_pieces import encode_texts, spelt_text
from portwise.llm.sharding import shard_by_bytes
from portwise.llm.spans import count_kind, of_kinds, spans_text
from portwise.llm.tokens import token_pieces
from portwise.llm.vector_search import nearest
from portwise.llm.web_archive import read_records, write_archive
from portwise.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    prepare_workers(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; ``held_out`` marks those no model has learnt from."""
    return identify_languages(_table(spark, folder, "documents"))


def repetition_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol, line and repetition counts of every document, and whether it is kept."""
    docs = _table(spark, folder, "documents")
    return docs.select("doc_id", repetition_rules(F.col("text")).alias("rules")).select("doc_id", "rules.*")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens."""
    return pack_documents(_table(spark, folder, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Place and checksum of the token pieces of each document's text."""
    pieces = docs.select("doc_id", F.explode(token_pieces(F.col("text"), MAX_TOKENS, checksums=True)).alias("p"))
    return pack(pieces.select("doc_id", "p.*"), "length", ["doc_id", "piece"])


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near copies of every document, on two-word shingles; the first of a group is kept."""
    found = near_duplicates(_table(spark, folder, "documents"), words=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def identical_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of identical texts of every document; the last of a group is kept."""
    return exact_copies(_table(spark, folder, "documents"), "doc_id", F.col("text"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of two or three words of each language over all documents."""
    return collocations(_table(spark, folder, "documents"), F.col("text"), F.col("lang"))


def byte_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in eight shards of nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64("text").alias("text_hash"),
        F.lit("bytes").alias("law"),
    )
    placed = shard_by_bytes(docs, F.col("size"), F.col("text_hash"))
    return placed.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document, counted by kind and as spans."""
    found = find_personal_data(_table(spark, folder, "documents"))
    fixed = of_kinds(F.col("spans"), pii.KINDS)
    return found.select(
        "doc_id", *[count_kind(F.col("spans"), k).alias(f"n_{k}") for k in pii.KINDS],
        F.sha2(spans_text(fixed, pii.KINDS, kind_first=True), 256).alias("base_sha256"),
        spans_text(F.col("spans"), [*pii.KINDS, pii.LABELLED], kind_first=True).alias("spans"),
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document, counted by kind and as spans."""
    docs = _table(spark, folder, "documents")
    found = docs.select("doc_id", secrets.find_secrets(F.col("text"), secrets.learn_secrets(docs)).alias("spans"))
    return found.select(
        "doc_id", *[count_kind(F.col("spans"), k).alias(f"n_{k}") for k in secrets.KINDS],
        F.sha2(spans_text(of_kinds(F.col("spans"), secrets.KINDS), secrets.KINDS), 256).alias("base_sha256"),
        spans_text(F.col("spans"), [*secrets.KINDS, secrets.LEARNT]).alias("spans"),
    )


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives with an index, then read back by byte ranges."""
    target = archive_folder(spark)
    index = write_archive(_table(spark, folder, "pages"), target, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    return read_records(index, target, payloads=False).drop("payload")


def archive_folder(spark: SparkSession) -> str:
    """A new folder for archives below the shared one, as a URI."""
    path = scratch_path(spark, "archive")
    return path if ":" in path else f"file://{path}"


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest others of every twentieth vector by inner product."""
    return nearest(_table(spark, folder, "embeddings"), lambda vec_id: vec_id % 20 == 0)


def sentence_piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every whole document, and a digest of the text they decode to."""
    found = encode_texts(_table(spark, folder, "documents"))
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.sha2(spelt_text(F.col("ids")), 256).alias("decoded_sha256")
    )


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of each document, its longest one, and digests of all and of what is left."""
    prepare_workers(docs.sparkSession)
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"], r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    length, period = -F.col("longest.less"), F.col("longest.period")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
