"""Names that clash, repeated and null ids, and unusual addresses in the corpus operators."""

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from riskfold.llm import license_scan, passages, source_mixing, tokens, warc

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def words(start, count):
    return " ".join(f"w{k}" for k in range(start, start + count))


def test_a_passage_twice_in_one_document_counts_that_document_once(spark):
    passage = words(0, 60)
    rows = [(1, f"{passage} {words(100, 80)} {passage}"), (2, f"{words(300, 70)} {passage}"), (2, f"{words(300, 70)} {passage}")]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.n_documents for r in found if r.doc_id == 1} == {3}


def test_near_duplicate_stage_keeps_one_row_of_each_class(spark):
    text = words(0, 100)
    rows = [(1, text), (1, text), (None, text), (None, f"{text} more"), (1, words(500, 50)), (None, None), (7, "")]
    docs = spark.createDataFrame([(i, t, "en", "a", 1) for i, t in rows], DOCUMENT).withColumn("row", F.lit("x"))
    kept = corpus_pipeline.near_duplicate_removal(spark, docs, "")
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect()]
    assert len(texts) == 4 and words(500, 50) in texts and None in texts and "" in texts
    assert corpus_pipeline.near_duplicate_removal(spark, docs.limit(0), "").count() == 0


def test_line_and_quality_stages_take_odd_rows(spark):
    line = "A line of some length that stands in several documents."
    rows = [(1, f"{line}\nFirst."), (1, f"{line}\nFirst."), (None, f"{line}\nOther."), (3, None), (4, "")]
    docs = spark.createDataFrame([(i, t, None, None, 1) for i, t in rows], DOCUMENT)
    kept = corpus_pipeline.line_deduplication(spark, docs, "")
    assert kept.columns == docs.columns and sum(line in r.text for r in kept.collect()) >= 1
    for stage in (corpus_pipeline.quality_rules, corpus_pipeline.line_deduplication):
        assert stage(spark, docs.limit(0), "").count() == 0
        assert stage(spark, docs, "").columns == docs.columns


def test_mixing_takes_any_column_names(spark):
    docs = spark.range(200).selectExpr("id AS doc_id", "CAST(id AS string) AS text", "IF(id % 2 = 0, 'a', NULL) AS source", "1 AS _draw", "2 AS _copies", "3 AS draw", "4 AS place", "5 AS chances", "6 AS _source", "7 AS number")
    mixed = source_mixing.mix_sources(docs, source_mixing.tempered_weights(docs))
    assert mixed.columns == [*docs.columns, "copy"]
    assert 120 < mixed.count() < 280 and mixed.select("_draw", "place", "number").distinct().collect() == [(1, 4, 7)]


def test_addresses_read_back_as_they_were(spark, scratch_dir):
    urls = ["http://a/b>", "http://a/\u2028c", "<urn:x-page:5>", "http://a/é?x=1", None]
    pages = spark.createDataFrame([(k, url, "text") for k, url in enumerate(urls)], "page_id long, url string, html string")
    found = warc.read_archive(spark, warc.write_archive(pages, f"{scratch_dir}/archive"))
    assert [r.url for r in found.orderBy(F.col("record_id").cast("int")).collect()] == urls


def test_notice_scores_stay_within_one():
    for total in range(1, 400):
        frequency = {int(w): (k * 37 + total) % (total + 1) for k, w in enumerate(tokens.word_hashes(" ".join(x.text for x in license_scan.NOTICES)))}
        index = license_scan.NoticeIndex(license_scan.NOTICES, frequency, total)
        found = tokens.words(pa.array([x.text for x in license_scan.NOTICES]))
        assert index.matches(found, 0.7)[2].max() <= 1
