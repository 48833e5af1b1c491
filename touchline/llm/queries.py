"""Corpus jobs over a folder of tables: each takes ``(spark, folder)``, applies one operator to a whole
table and returns its full result with the digest columns that make it easy to compare."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import (html_text, licenses, line_runs, mixing, neighbours, packing, phrases, quality, repeats, secrets,
                           sharding, simhash)
from touchline.sources.tables import read_table

BASE_KINDS = secrets.KINDS[:3]
VOCABULARY = "byte_bpe_50k.tiktoken"
# The one special token that the vocabulary's own definition adds.
SPECIAL = {"<|endoftext|>": 50256}


def tokenizer_path() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in training sequences of at most 1024 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_path(), special=SPECIAL)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every stored web page."""
    return html_text.extract_main_text(read_table(spark, folder, "pages"))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts per base pattern, all spans, and a digest of the base spans."""
    found = secrets.find_secrets(read_table(spark, folder, "documents"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[count(kind) for kind in BASE_KINDS],
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of earlier documents."""
    return repeats.remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), "kept_sha256")


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document enters a mix of good, poor and toxic text with the default weights."""
    return mixing.mix_to_targets(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents state, by the default notices."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def corpus_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes, equal texts together."""
    return sharding.shard_by_bytes(read_table(spark, folder, "documents"), 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.search(neighbours.build_index(vectors), vectors.where(F.col("vec_id") % 100 == 0))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Word and repetition counts of every document and whether it is kept."""
    return quality.quality_rules(read_table(spark, folder, "documents")).drop("removed_lines")


def drop_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, those that other documents repeat, and a digest of the text without these."""
    return line_runs.drop_shared_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of every language."""
    return phrases.collocations(read_table(spark, folder, "documents"))
