"""Jobs over a data folder for the text operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorslots.llm.byte_bpe import encode_documents, read_ranks
from sensorslots.llm.exact_dedup import exact_copies
from sensorslots.llm.language import fit_languages, identify_languages
from sensorslots.llm.near_dedup import near_copies
from sensorslots.llm.neighbours import nearest
from sensorslots.llm.packing import pack_documents
from sensorslots.llm.repeats import repeated_words
from sensorslots.llm.secrets import KINDS, find_secrets
from sensorslots.llm.sharding import assign_shards
from sensorslots.llm.storage import text_batches
from sensorslots.llm.toxicity import fit_toxicity, toxicity

SHARDS = 24


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    text_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def fold(folds: int, column: str = "doc_id") -> Column:
    """A row's fold, from the CRC-32 of its id written as text; a null id is in fold 0."""
    return F.coalesce(F.crc32(F.encode(F.col(column).cast("string"), "UTF-8")) % folds, F.lit(0))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; fold 1 of 3 is held out from training."""
    docs = table(spark, folder, "documents")
    held = fold(3) == 1
    model = fit_languages(docs.where(~held), F.col("doc_id"), "text", "lang")
    return identify_languages(docs, model).select("doc_id", held.alias("held_out"), "lang_pred", "score")


def exact_document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have the same text but for white space, and which of them stays."""
    found = exact_copies(table(spark, folder, "documents"))
    return found.select("document.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text read back from them."""
    ranks = read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    docs = table(spark, folder, "documents")
    text_batches(spark, 10_000)  # more documents share more words
    return encode_documents(docs, ranks).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards whose row counts differ by one at most."""
    placed = assign_shards(table(spark, folder, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies of every document, and which document of it stays."""
    return near_copies(table(spark, folder, "documents")).select("doc_id", "class_id", "class_size", "kept")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = find_secrets(table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"].isin(*KINDS[:3]))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *(count(kind) for kind in KINDS[:3]), F.sha2(joined(base), 256).alias("base_sha256"), joined("secrets").alias("spans")
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; fold 0 of 5 is held out from training."""
    docs = table(spark, folder, "documents")
    model = fit_toxicity(docs, table(spark, folder, "labels").where(fold(5) != 0))
    scored = docs.select("doc_id", (fold(5) == 0).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, tokenised and packed into sequences of 2048 tokens."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        packed = pack_documents(table(spark, folder, "documents"), file.read(), keep_ids=False)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in repeated passages, and a digest of the words left."""
    found = repeated_words(table(spark, folder, "documents"))
    return found.select("document.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
