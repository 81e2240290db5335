"""Training corpus pipeline: from raw documents to packed token sequences.

Each stage takes the documents its predecessor kept and returns the ones it
keeps, with the same columns; the last returns the packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.llm import language, mixing, packing, shingle_join, toxicity
from pricewise.llm.queries import MIXING_POWERS
from pricewise.llm.textops import fold, stored


def _aside(docs: DataFrame) -> DataFrame:
    """The text beside one column that holds all others, whose names then clash with no result."""
    return docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("_other"))


def _restored(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, after :func:`_aside`."""
    return found.select(*[F.col(c if c == "text" else f"_other.`{c}`").alias(c) for c in docs.columns])


def identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told: no text, or no letter in it.

    If no document has a ``lang`` to learn from, those with a letter are kept all the same.
    """
    model = language.train(docs.filter(fold("doc_id", 5) != 0))
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language.identify(_aside(docs), model)
    return _restored(found.filter(F.col("lang_pred") != language.UNDETERMINED), docs)


def harmless(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic documents; the model learns from the folder's ``labels``."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.train(docs.select("doc_id", "text").join(labels, "doc_id"))
    return _restored(toxicity.score(_aside(docs), model).filter(F.col("toxicity") < 0.3), docs)


def unlike(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and all without an id."""
    groups = shingle_join.similar_groups(docs.filter("doc_id IS NOT NULL").select("doc_id", "text"))
    first = groups.filter(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionAll(docs.filter("doc_id IS NULL"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents so that sources, languages and topics have flatter shares; keep all without an id."""
    kept = mixing.mix_to_targets(docs.filter("doc_id IS NOT NULL").select("doc_id", "text", "lang", "source"), MIXING_POWERS).filter("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").unionAll(docs.filter("doc_id IS NULL"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay the documents into sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


STAGES = [("language", identified), ("toxicity", harmless), ("near_duplicates", unlike), ("mixture", mixed), ("packing", packed)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is stored before the next stage."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
