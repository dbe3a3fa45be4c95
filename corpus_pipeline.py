"""Corpus pipeline from raw documents to token ids: filter by language, deduplicate, redact secrets, resample, tokenize.

Each stage takes the Spark session, the previous stage's output, and the directory containing the corpus tables.
All stages except the last preserve the input columns. Empty input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from twinsift.llm import bpe
from twinsift.llm.corpus import read_corpus_table
from twinsift.llm.jaccard_join import drop_near_duplicates
from twinsift.llm.language_id import fit_languages, keep_identified
from twinsift.llm.mixing import resample
from twinsift.llm.queries import BYTE_TOKENIZER, training_mixture
from twinsift.llm.secret_scan import redact_secrets
from twinsift.llm.vocabulary import resolve_tokenizer_path
from twinsift.plans.lineage import release_spooled, spool


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on labelled documents; drop texts that are null, have no letters or are unidentified."""
    return keep_identified(docs, fit_languages(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the smallest id in each group. Rows with blank text or a null id are retained."""
    return drop_near_duplicates(docs)


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No rows are dropped, and null text remains null."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample documents so the labelled domains match their target weights. Keep all rows if there are no labels."""
    return resample(docs, training_mixture(docs, sf_dir))


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, token ``ids`` and decoded ``text`` per row. Null text is treated as empty."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    # Materialize first: encoding and decoding in one task needs two Python workers per core, and both outlive the task.
    encoded_df = spool(bpe.encode(docs, tokenizer_path)).withColumn(
        "token_ids", col("ids")
    )
    decoded_df = bpe.decode(encoded_df, tokenizer_path).withColumnRenamed(
        "token_ids", "ids"
    )
    return decoded_df.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids", "text"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("secret_scan", redact_credentials),
    ("mixing", mix_to_target_weights),
    ("bpe", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = spool(stage(spark, docs, sf_dir))
        release_spooled(previous_docs)
    return docs
