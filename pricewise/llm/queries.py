"""The operators of this package applied to whole tables of a folder.

Each function takes the session and a folder that holds ``documents``,
``labels`` and ``pages`` as Parquet, and returns one row per document, piece, page or phrase.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.llm import (collocations, language, licenses, mixing, online_packing, packing, quality, shingle_join, subword_lm,
                           toxicity, warc)
from pricewise.llm.textops import fold, stored
from pricewise.session import fresh_dir


# Powers that token shares are raised to when sources are mixed: 1 keeps them, 0 evens them out.
MIXING_POWERS = {"source": 0.5, "lang": 0.7, "topic": 0.7}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a fifth of the labelled ones is held out of training."""
    docs = _table(spark, folder, "documents")
    model = language.train(docs.filter(fold("doc_id", 5) != 0))
    return (language.identify(docs.select("doc_id", "text"), model)
            .select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, a fixed base test, and the learned rules' verdict."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = stored(quality.text_statistics(docs).drop("text"), "text-statistics")
    labels = _table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    rules = quality.learn_rules(found.join(labels, "doc_id"), "label")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return found.select("doc_id", *quality.STATISTICS[:5], failed.alias("base_failed"),
                        (~failed & quality.verdict(rules)).alias("kept"))


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document laid into sequences of at most 2048 tokens; one row per piece."""
    path = tokenizer or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    return packing.pack_documents(_table(spark, folder, "documents"), path)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to seekable archives and read back; repeated payloads are revisits."""
    target = fresh_dir(spark, "page-archives")
    pages = warc.with_revisits(_table(spark, folder, "pages").select("page_id", "url", "html"))
    index = warc.write_archives(pages, target, date="2025-12-31T00:00:00Z")
    return warc.read_archives(index, target).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_likelihoods(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Log-probability of every document; a seventh of them is held out of training."""
    path = tokenizer or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    held_out = fold("doc_id", 7) == 2
    found = subword_lm.score_documents(_table(spark, folder, "documents"), ~held_out, path)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labelled ones is held out of training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").select("doc_id", "toxic")
    held_out = fold("doc_id", 4) == 2
    model = toxicity.train(docs.join(labels, "doc_id").filter(~held_out))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                                              (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document by shared 5-word shingles."""
    return shingle_join.similar_groups(_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices found in every document."""
    found = licenses.scan_licenses(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.size("licenses").alias("n_notices"), "licenses")


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling weight of every document for flatter shares of sources, languages and topics."""
    return mixing.mix_to_targets(_table(spark, folder, "documents"), MIXING_POWERS)


def streamed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document laid into full sequences of 2048 tokens in one pass; one row per piece."""
    path = tokenizer or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    return online_packing.pack_online(_table(spark, folder, "documents"), path).drop("ids")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most exclusively."""
    return collocations.collocations(_table(spark, folder, "documents"))
