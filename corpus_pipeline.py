"""From raw documents to training sequences.

Documents in no recognisable language are dropped, then all but one of equal
and of nearly equal texts; secrets are masked; what is left is packed. Each
stage's result is written to the cluster's shared folder before the next reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import exact_dedup, language, near_dedup, packing, secrets
from marquee.llm.common import free_name, stored


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters, and those that hardly share a letter sequence with any language learned."""
    model = language.learn_languages(docs)
    name = free_name(docs, "language")
    found = docs.withColumn(name, language.language_of(model))
    known = (F.col(name)["lang_pred"] != language.UNDETERMINED) & (F.col(name)["score"] >= 0.2)
    return found.filter(known if model.languages else F.col("text").rlike(r"\p{L}")).drop(name)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document stays of those with equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document stays of each group that shares 80 % of its runs of five words."""
    return near_dedup.drop_near_copies(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keys and passwords are masked in the texts; all documents stay."""
    masked = secrets.redact(docs, path="source" if "source" in docs.columns else None)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 2048."""
    return packing.pack_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), with_ids=False)


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
