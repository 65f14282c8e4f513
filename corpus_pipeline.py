"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents that the stage before kept and the
folder of tables, which holds the labels. ``run`` writes every stage's result
under the shared checkpoint folder and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import stored, tokenizer_file
from tidewater.llm.language import identify_language, train_language
from tidewater.llm.mixing import mix
from tidewater.llm.packing import pack
from tidewater.llm.quality import score_quality, train_quality
from tidewater.llm.simhash import near_duplicates
from tidewater.llm.tables import BYTE_VOCABULARY, set_aside, table

UNSURE = 0.4


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likelier junk than prose."""
    labels = table(spark, sf_dir, "labels").select("doc_id", "quality").where(~set_aside(3, 1))
    model = train_quality(docs, labels)
    return score_quality(docs, model).where("predicted = 1").select(docs.columns)


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, or whose language can't be told."""
    found = identify_language(docs, train_language(docs.where(~set_aside(4, 2))))
    return found.where((F.col("lang_pred") != "und") & (F.col("score") >= UNSURE)).select(docs.columns)


def near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    A document without an id gets a negative one from its text. Of rows with the
    same id and text, one stays; rows with one id and other texts count as one
    document that has both.
    """
    hashed = F.xxhash64("text")
    keyed = docs.withColumns({"_key": F.coalesce("doc_id", -1 - F.shiftrightunsigned(hashed, 2)), "_hash": hashed})
    found = near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"))
    first = found.where("doc_id = component_id").select(F.col("doc_id").alias("_key"))
    return keyed.join(first, "_key", "left_semi").dropDuplicates(["_key", "_hash"]).select(docs.columns)


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and drop documents so that the sources meet their weights. Only those that
    make up over a twentieth of their source are cut; each part is a row with its own
    text and length."""
    drawn = mix(docs, whole=True).where(F.col("shard").isNotNull())
    return drawn.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences."""
    return pack(docs, tokenizer_file(BYTE_VOCABULARY))


STAGES = [("quality", quality), ("language", language), ("near duplicates", near_duplicate), ("mixture", mixture), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
