"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns a table that is written as Parquet and read
again as the next stage's ``docs``. All but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import mixing, packing, quality, secrets, simhash
from touchline.llm.queries import SPECIAL, tokenizer_path
from touchline.llm.staging import staged
from touchline.sources.tables import read_table


def _rows(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the whole row as ``row``, so no column of ``docs`` can clash with those that a stage adds."""
    return docs.select("doc_id", F.struct("*").alias("row"))


def _with_text(row: Column, text: Column, docs: DataFrame) -> Column:
    """``row`` with another text, and its length where the table has one."""
    row = row.withField("text", text)
    return row.withField("n_chars", F.length(text).cast("long")) if "n_chars" in docs.columns else row


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without their host's boilerplate lines.

    A null text counts as empty and goes, as do rows without an id. Repeated rows stay or go together. An empty table stays empty."""
    verdict = quality.quality_rules(docs).where("kept").select("doc_id", "removed_lines").dropDuplicates(["doc_id"])
    text = quality.without_lines(F.col("row.text"), F.col("removed_lines"))
    return _rows(docs).join(verdict, "doc_id").select(_with_text(F.col("row"), text, docs).alias("row")).select("row.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group.

    Null and empty texts form one group. Rows without an id go; all rows with the group's smallest id stay. An empty table stays
    empty."""
    first = simhash.near_duplicates(docs).where(F.col("doc_id") == F.col("component_id")).select("doc_id")
    return _rows(docs).join(first, "doc_id", "left_semi").select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets replaced by a mark. A null text stays null; every row stays."""
    return _rows(docs).select(_with_text(F.col("row"), secrets.mask_secrets(F.col("row.text")), docs).alias("row")).select("row.*")


def mix_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the target mix takes them.

    A null text counts as empty. Rows without an id go; repeated rows are each taken as often. An empty table stays empty, and
    without labels every document stays once."""
    rates = (mixing.mix_to_targets(docs, read_table(spark, folder, "labels")).where("copies > 0")
             .select("doc_id", "copies").dropDuplicates(["doc_id"]))
    return (_rows(docs).join(rates, "doc_id").select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
            .select("row.*"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents in training sequences. A null text is empty; repeated rows and rows without an id are packed too."""
    return packing.pack_documents(docs, tokenizer_path(), special=SPECIAL)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", keep_one_per_group),
    ("secrets", mask_secrets),
    ("mixing", mix_domains),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each result written to the shared work folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
