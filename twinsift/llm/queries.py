"""Corpus queries that run each operator with its default settings on a directory of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    octet_length,
    sha2,
    size,
    to_json,
    transform,
)

from twinsift.llm import bpe
from twinsift.llm.chat import format_chats
from twinsift.llm.corpus import document_key, read_corpus_table, join_results
from twinsift.llm.domains import fit_domains
from twinsift.llm.jaccard_join import jaccard_components
from twinsift.llm.language_id import fit_languages, identify_languages
from twinsift.llm.mixing import Mixture, fit_mixture
from twinsift.llm.quality import fit_quality_model, evaluate_quality
from twinsift.llm.repeats import remove_repeats
from twinsift.llm.secret_scan import BASE_RULES, find_secrets
from twinsift.llm.shared_passages import find_shared_passages
from twinsift.llm.token_files import read_token_files, write_token_files
from twinsift.llm.vocabulary import resolve_tokenizer_path
from twinsift.plans.lineage import new_workspace_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
# Target fraction of tokens from each domain in the training mixture.
DOMAIN_TARGETS = {"en": 0.56, "de": 0.17, "fr": 0.17, "es": 0.10, "low_quality": 0.0}


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return jaccard_components(read_corpus_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, with a quarter of the documents held out of training."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    model = fit_languages(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def token_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as packed token ids, then read back each document's offset, token count and checksum."""
    path = new_workspace_path(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        path,
        resolve_tokenizer_path(WORD_TOKENIZER),
        END_ID,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secret spans in each document, with counts and a digest of the base rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, adding digests of the token ids and the decoded text."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    encoded_df = bpe.encode(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_path
    ).withColumns(
        {
            "n_tokens": size("ids").cast("long"),
            "ids_sha256": sha2(btrim(to_json("ids"), lit("[]")), 256),
        }
    )
    return (
        bpe.decode(encoded_df, tokenizer_path)
        .withColumn("decoded_sha256", sha2("text", 256))
        .drop("text")
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated passages of at least 400 bytes and report statistics for each document.

    ``n_shared_words`` counts the words in passages of over 50 words that also occur in another document. Shared
    passages shorter than 400 bytes are reported but not removed.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    join_keys = document_key()
    shared_counts_df = (
        find_shared_passages(docs)
        .groupBy(*join_keys)
        .agg(F.sum(col("end") - col("start")).alias("n_shared_words"))
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    report_df = remove_repeats(docs).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        join_keys["text_hash"].alias("text_hash"),
    )
    joined_df = join_results(
        report_df, shared_counts_df, join_keys | {"text_hash": col("text_hash")}
    )
    return joined_df.drop("text_hash").fillna(0, "n_shared_words")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document using the base rules and its similarity to documents labelled as high quality."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter("quality = 1")
    )
    quality_df = evaluate_quality(docs, model)
    return quality_df.select(*quality_df.drop("text_hash", "score").columns, "score")


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates for the target language proportions, with a zero target for low quality."""
    mixture = training_mixture(
        read_corpus_table(spark, data_dir, "documents"), data_dir
    )
    posteriors = {
        domain: col("posterior")[i] for i, domain in enumerate(mixture.wanted)
    }
    posterior_cols = (
        posteriors.get(domain, lit(0.0)).alias(f"p_{domain}")
        for domain in DOMAIN_TARGETS
    )
    return mixture.rates.select("doc_id", "n_tokens", *posterior_cols, "rate", "copies")


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the roles of every conversation and render it for training."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))


def training_mixture(docs: DataFrame, data_dir: str) -> Mixture:
    """Fit the largest mixture that the domain targets allow without repeating documents.

    Domains are learned from the labelled documents. High-quality documents use their language as the domain, and
    low-quality documents use ``low_quality``.
    """
    labels_df = read_corpus_table(docs.sparkSession, data_dir, "labels").select(
        "doc_id", "quality"
    )
    domain = expr("CASE quality WHEN 1 THEN lang WHEN 0 THEN 'low_quality' END")
    labelled_df = labels_df.join(
        docs.select("doc_id", "lang").distinct(), "doc_id"
    ).withColumn("domain", domain)
    return fit_mixture(docs, fit_domains(docs, labelled_df), DOMAIN_TARGETS)
