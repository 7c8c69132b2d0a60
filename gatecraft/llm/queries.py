"""The text operators as jobs over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatecraft.llm import (
    decontaminate, host_rules, html_text, katz, line_templates, mixing, rule_ensemble, simhash, suffix_index,
    token_alignment, token_counts, warc)
from gatecraft.llm.common import documents
from gatecraft.session import scratch_dir


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    out = line_templates.drop_template_lines(documents(spark, tables_dir))
    return out.select("doc.doc_id", F.col("kept_text").alias("text"), "n_lines", "n_dropped")


def host_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measures and whether the host-level rules keep it."""
    docs = documents(spark, tables_dir).select("doc_id", "text", "source")
    return host_rules.judge(docs).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "host_rate")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix with weighted sources takes."""
    docs = documents(spark, tables_dir).select("doc_id", "text", "source")
    return mixing.mix(docs).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    found = simhash.near_duplicates(documents(spark, tables_dir))
    return found.select(
        F.col("key").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold benchmark items: one row per document and item."""
    found = decontaminate.leaks(documents(spark, tables_dir), documents(spark, tables_dir, "benchmark"))
    return found.select(F.col("key").alias("doc_id"), F.col("item").alias("item_id"), "cosine",
                        F.col("common").alias("common_share"), F.col("answer").alias("answer_share"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and describe every record."""
    pages = documents(spark, tables_dir, "pages")
    folder = scratch_dir(spark, "archives")
    warc.write_archives(pages, folder)
    kind = dict(pages.dtypes)["page_id"]
    return warc.read_archives(spark, folder).select(
        F.col("id").cast(kind).alias("page_id"), F.col("payload_bytes").cast("bigint").alias("payload_bytes"),
        "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality with rules learned from the labelled ones.

    A fifth of the documents, chosen by a hash of their id, is held out from training.
    """
    docs = documents(spark, tables_dir).select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    labels = documents(spark, tables_dir, "labels").where(~held_out).groupBy("doc_id").agg(
        F.max("quality").alias("label")).where("label is not null")
    # Only as many labels as the training uses are joined with the texts.
    labels = labels.orderBy(F.xxhash64("doc_id")).limit(rule_ensemble.TRAINING_ROWS)
    rules, start = rule_ensemble.train(docs.join(labels, "doc_id"))
    scored = rule_ensemble.score(docs, rules, start)
    return scored.select("doc.doc_id", "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document under a model learned from most of them.

    A seventh of the documents, chosen by a hash of their id, is held out from training.
    """
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    found = katz.score_documents(documents(spark, tables_dir), ~held_out)
    return found.select(F.col("key").alias("doc_id"), (~F.col("train")).alias("held_out"), "n_tokens",
                        "n_known", "train_tokens", "base_score", "score")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return documents(spark, tables_dir, "pages").select(
        "page_id", "url", html_text.main_text_column("html").alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("bigint"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are removed."""
    found = suffix_index.remove_repeats(documents(spark, tables_dir))
    return found.select(F.col("key").alias("doc_id"), "n_bytes", "n_removed", "n_spans",
                        F.sha2("kept", 256).alias("kept_sha256"))


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_groups(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers match in every document.

    ``tokenizers`` is the folder of their files; TOKENIZER_DIR names it otherwise.
    """
    pieces = _tokenizer("piece_bpe_32k.model", tokenizers)
    aligned = token_alignment.align(
        documents(spark, tables_dir), _tokenizer("byte_bpe_50k.json", tokenizers), pieces)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    rated = token_alignment.rate_links(aligned.withColumn("groups_sha256", digest).drop("groups"), pieces)
    return rated.select(F.col("key").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        "groups_sha256")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizers: str | None = None,
                    limit: int = 4096) -> DataFrame:
    """Every document's number of tokens, and whether it has more than ``limit``.

    ``tokenizers`` is the folder of the vocabulary; TOKENIZER_DIR names it otherwise.
    """
    counted = documents(spark, tables_dir).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_counts.token_count("text", _tokenizer("piece_bpe_32k.model", tokenizers)).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
