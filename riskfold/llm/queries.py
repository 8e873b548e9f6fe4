"""Corpus jobs over a folder of tables (``documents``, ``pages``, ``benchmark``, ``labels``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm import decontamination, divergence, license_scan, line_dedup, lm_scoring, ngram_join, passages, quality, secret_scan, source_mixing, url_reputation, warc
from riskfold.llm.storage import scratch_path

URL_RULES = (
    url_reputation.Rule("allow", "com", "/"),
    url_reputation.Rule("block", "example.com", "/en/"),
    url_reputation.Rule("allow", "www.example.com", "/en/"),
    url_reputation.Rule("block", "net", "/es/"),
    url_reputation.Rule("block", "net", "/fr/"),
)


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's URL judged by the rules and by its host's reputation.

    A page's URL path ends with the number of the document made from it; labelled
    documents of low quality or with toxic text are bad outcomes.
    """
    pages = _table(spark, sf_dir, "pages").select("page_id", "url")
    labels = _table(spark, sf_dir, "labels").groupBy("doc_id").agg(F.max(((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")).alias("bad"))
    number = F.regexp_extract(url_reputation.split_url(F.col("url"))[1], r"/(\d{1,18})(?:\.\w+)?/?$", 1)
    outcomes = pages.select("url", F.when(number != "", number).cast("long").alias("doc_id")).join(labels, "doc_id").select("url", "bad")
    return url_reputation.judge_urls(pages, outcomes, URL_RULES)


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and notices of every document, with the best notice's score."""
    def joined(labels: str) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    found = license_scan.scan_licenses(_table(spark, sf_dir, "documents"))
    return found.select(
        "doc_id", "n_words", F.size("phrase_words").cast("long").alias("n_base"), F.array_min("phrase_words").alias("first_word"), F.array_max("phrase_words").alias("last_word"),
        joined("phrase_labels").alias("base_labels"), F.array_join(F.array_sort(F.array_union("phrase_labels", "notice_labels")), ",").alias("labels"),
        F.coalesce(F.array_max("notice_scores"), F.lit(0.0)).alias("score"),
    )


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents repeated so that each source has a share by the square root of its size."""
    docs = _table(spark, sf_dir, "documents")
    return source_mixing.mix_sources(docs, source_mixing.tempered_weights(docs))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items that stand in documents."""
    return decontamination.find_test_items(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a model trained on all of them."""
    return lm_scoring.score_documents(_table(spark, sf_dir, "documents"))


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Line numbers of each document that repeat an earlier line of the corpus, exactly or nearly."""
    return line_dedup.repeated_lines(_table(spark, sf_dir, "documents")).drop("text_key")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text measures and the verdict of the quality rules for every document."""
    judged = quality.judge(_table(spark, sf_dir, "documents"))
    return judged.select("doc_id", *quality.MEASURES, "base_failed", "kept", F.size("removed_lines").alias("n_removed_lines"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class and number of near duplicates of every document."""
    return ngram_join.ngram_join(_table(spark, sf_dir, "documents"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes all pages to a content-addressed WARC archive and lists its records as read back."""
    archive = warc.write_archive(_table(spark, sf_dir, "pages"), scratch_path(spark, "warc"))
    records = warc.read_archive(spark, archive)
    return records.select(F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"), "verified")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Occurrences of passages of 50 words or more that several documents share."""
    return passages.repeated_passages(_table(spark, sf_dir, "documents"))


def secret_places(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document, also those that only have the format of secrets found elsewhere."""
    docs = _table(spark, sf_dir, "documents")
    found = secret_scan.scan_secrets(docs, secret_scan.infer_formats(secret_scan.labelled_credentials(docs)))

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda x: x.kind.isin(*secret_scan.PATTERNS))
    return found.select("doc_id", *map(count, secret_scan.PATTERNS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def source_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the sources of each language lie apart in their words, and which words set them apart."""
    return divergence.source_divergence(_table(spark, sf_dir, "documents"))
