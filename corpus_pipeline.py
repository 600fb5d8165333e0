"""From raw documents to packed training sequences.

Every stage takes (spark, documents, data folder) and works on all rows that the
stage before it kept.  ``run`` writes each stage's result under the checkpoint
folder and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorslots.llm.exact_dedup import drop_exact_copies
from sensorslots.llm.near_dedup import drop_near_copies
from sensorslots.llm.packing import pack_documents
from sensorslots.llm.queries import table, tokenizer_file
from sensorslots.llm.secrets import mask_secrets
from sensorslots.llm.storage import saved, text_batches
from sensorslots.llm.toxicity import drop_toxic, fit_toxicity


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that a classifier, fitted on the labelled ones, holds to be toxic."""
    return drop_toxic(docs, fit_toxicity(docs, table(spark, folder, "labels")))


def without_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of all documents whose texts are equal but for white space."""
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    text_batches(spark)
    return drop_near_copies(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask the secrets in all texts; every document stays."""
    text_batches(spark)
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else masked


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise all documents and pack them into sequences of 2048 tokens."""
    text_batches(spark)
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        return pack_documents(docs, file.read())


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_exact_copies),
    ("near dedup", without_near_copies),
    ("secret scans", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a data folder; the packed pieces."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
