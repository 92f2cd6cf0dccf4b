"""Runnable jobs over a folder of tables: documents, labels, pages and embeddings.

Each takes a session and the folder. The jobs that tokenize read their
vocabulary from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import bpe, exact_dedup, language, near_dedup, neighbours, ngram_lm, packing, personal_data, secrets, toxicity, warc
from marquee.llm.common import in_fold
from marquee.session import fresh_dir


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share 80 % of their word pairs."""
    return near_dedup.near_copy_groups(_read(spark, data_dir, "documents"), width=2).drop("text_key")


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list what the archives hold."""
    path = fresh_dir(spark, "web_archive")
    warc.write_archives(_read(spark, data_dir, "pages"), path)
    return warc.read_records(spark, path).withColumnRenamed("record_id", "page_id")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return neighbours.nearest(_read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose texts are equal but for white space."""
    return exact_dedup.copy_groups(_read(spark, data_dir, "documents"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate for a secret in the documents, judged; the strings themselves stay out of the result."""
    found = secrets.scan(_read(spark, data_dir, "documents"), path="source")
    return found.drop("candidate", "text_key")


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents, learned from six sevenths of them."""
    return ngram_lm.score_texts(_read(spark, data_dir, "documents"), in_fold("doc_id", 7, 2))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of them."""
    docs = _read(spark, data_dir, "documents")
    model = language.learn_languages(docs.filter(~in_fold("doc_id", 3, 1)))
    found = docs.select("doc_id", in_fold("doc_id", 3, 1).alias("held_out"), language.language_of(model).alias("l"))
    return found.select("doc_id", "held_out", "l.lang_pred", "l.score")


def encoded_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's tokens and of the text decoded from them."""
    return bpe.encode_texts(_read(spark, data_dir, "documents"), _vocabulary("word_bpe_49k.json"), with_ids=False)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels of four fifths of them."""
    docs = _read(spark, data_dir, "documents")
    model = toxicity.learn_toxicity(docs, _read(spark, data_dir, "labels").filter(~in_fold("doc_id", 5, 0)))
    scored = docs.select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), toxicity.toxicity_of(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_texts(_read(spark, data_dir, "documents"), _vocabulary("byte_bpe_50k.tiktoken"), with_ids=False)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds e-mail and IP addresses, card and phone numbers and other personal data."""
    return personal_data.report(_read(spark, data_dir, "documents"))
