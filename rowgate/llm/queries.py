"""Corpus preparation jobs over a folder of tables, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.llm import (
    decontaminate, jaccard_join, knn_join, licence_scan, mixture, quality, repeated_strings, secret_scan, sentence_spans,
    surrogates, token_records,
)
from rowgate.sources.tables import read_parquet_table
from rowgate.workspace import scratch_path


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document's text comes from benchmark items, and from which."""
    docs = read_parquet_table(spark, data_dir, "documents").select("doc_id", "text")
    marked = decontaminate.mark_overlaps(docs, read_parquet_table(spark, data_dir, "benchmark"), keep_text=False)
    n_hit = F.size("overlap.hit_words").cast("long")
    return marked.select(
        "doc_id", "overlap.n_words", n_hit.alias("n_hit"), F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    plan = mixture.plan_mixture(read_parquet_table(spark, data_dir, "documents"))
    return plan.select(F.col("key").alias("doc_id"), "size", "source_size", "target",
                       (F.col("size") * F.size("shards")).alias("taken"), "shards")


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document: counts and positions by kind."""
    found = secret_scan.find_secrets(read_parquet_table(spark, data_dir, "documents"))
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    base = [rule.kind for rule in secret_scan.BASE_RULES]
    return found.select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(_span_list(of(*base)), 256).alias("base_sha256"), _span_list(F.col("spans")).alias("spans"))


def token_records_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place and checksum in freshly written token-id files."""
    folder = scratch_path(spark, "token-records")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    index = token_records.write_and_verify(read_parquet_table(spark, data_dir, "documents"), folder, tokenizer)
    return index.select(F.col("key").alias("doc_id"), "start", "n_tokens", "ids_crc32", "file", "offset", "length")


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for each document, learnt from three quarters of the labels."""
    docs = read_parquet_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_parquet_table(spark, data_dir, "labels").where(~held_out)
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels), keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles."""
    found = jaccard_join.group_similar(
        read_parquet_table(spark, data_dir, "documents"), words=4, threshold=jaccard_join.Threshold(85, 100))
    return found.withColumnRenamed("component", "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that occur earlier in the corpus."""
    docs = read_parquet_table(spark, data_dir, "documents").select("doc_id", "text")
    words = F.aggregate("removed", F.lit(0), lambda total, span: total + span["end"] - span["start"])
    return sentence_spans.drop_repeated_passages(docs).select(
        "doc_id", "text", F.coalesce(words, F.lit(0)).alias("n_removed"), "removed")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors with the largest inner product for every hundredth vector."""
    vectors = knn_join.quantise(read_parquet_table(spark, data_dir, "embeddings"))
    return knn_join.top_k(vectors, F.col("id") % 100 == 0).withColumnRenamed("id", "vec_id")


def licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licences that each document states or is."""
    docs = read_parquet_table(spark, data_dir, "documents")
    return licence_scan.find_licences(docs, licence_scan.known_licences(spark))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with surrogates in place of personal data.

    The key is ``SURROGATE_SECRET``; without it, one is drawn for this run and forgotten.
    """
    docs = read_parquet_table(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, os.environ.get("SURROGATE_SECRET") or secrets.token_hex(32))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 100-byte strings that start earlier in the corpus."""
    docs = read_parquet_table(spark, data_dir, "documents").select("doc_id", "text")
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return repeated_strings.drop_repeated_strings(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
