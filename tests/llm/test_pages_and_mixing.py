"""URL verdicts, the WARC archive, source mixing and components on small made-up rows."""

import hashlib

import pytest

from riskfold.llm import components, source_mixing, storage, url_reputation, warc
from riskfold.llm.url_reputation import Rule

RULES = (Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"))


def test_longest_rule_then_reputation(spark):
    urls = ["http://a.example.com/en/1", "https://www.EXAMPLE.com/en/?x", "http://notexample.com/en/", "http://x.com", None, "no scheme", "http://bad.org/1", "http://new.bad.org/1", "http://good.net:80/1#://"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = [("http://bad.org/", 1)] * 60 + [("http://good.net:80/", 0)] * 200 + [("http://fine.net/", 0)] * 100 + [("http://good.net:80/", None)]
    got = {r.page_id: r for r in url_reputation.judge_urls(pages, spark.createDataFrame(labelled, "url string, bad int"), RULES).collect()}
    assert [got[k].rule for k in range(4)] == ["example.com/en/", "www.example.com/en/", "com/", None]
    assert [got[k].verdict for k in (0, 1, 2)] == ["block", "allow", "allow"]
    assert (got[4].host, got[4].path, got[5].host, got[5].path) == ("", "", "", "")
    assert (got[8].host, got[8].path) == ("good.net:80", "/1")
    assert got[6].verdict == "block" and got[8].verdict == "allow"
    # A host without labels takes over its domain's rate, with less certainty.
    assert got[7].n == 0 and got[8].bad_rate < got[7].bad_rate <= got[6].bad_rate and got[7].bad_rate_low < got[6].bad_rate_low


def test_pages_without_labels_or_rows(spark):
    none = spark.createDataFrame([], "url string, bad int")
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    assert url_reputation.judge_urls(pages, none, RULES).first().verdict == "allow"
    assert url_reputation.judge_urls(pages.limit(0), none, ()).count() == 0


def test_archive_round_trip(spark):
    long, short = "é" * 600, "small"
    rows = [(1, "http://a/1", long), (2, "http://a/2", long), (3, "http://a/3\r\nX: y", short), (4, None, short), (5, "http://a/5", None), (6, "http://a/6", "z" * 1000), (6, "http://a/6", "z" * 1000)]
    archive = warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), storage.scratch_path(spark, "warc-test"))
    assert spark.read.parquet(archive.payloads).count() == 4
    got = warc.read_archive(spark, archive).collect()
    assert len(got) == 7 and all(r.verified for r in got)
    for r in got:
        payload = (rows[int(r.record_id) - 1][2] or "").encode()
        assert bytes(r.payload) == payload and r.payload_digest == hashlib.sha1(payload).hexdigest() and r.payload_bytes == len(payload)
        header, _, block = bytes(r.record).partition(b"\r\n\r\n")
        fields = dict(x.split(": ", 1) for x in header.decode().split("\r\n")[1:])
        assert int(fields["Content-Length"]) == len(block) - 4 and block.endswith(b"\r\n\r\n")
        assert (r.record_type, r.refers_to) == (("revisit", "2") if r.record_id == "1" else ("response", None))


def test_mix_reaches_target_shares(spark):
    rows = [(k, "t", "big" if k % 4 else None) for k in range(8000)]
    docs = spark.createDataFrame([*rows, (9000, None, "absent")], "doc_id long, text string, source string")
    weights = spark.createDataFrame([("big", 1.0), (None, 2.0), (None, 1.0), ("unknown", 0.0)], "source string, weight double")
    mixed = source_mixing.mix_sources(docs, weights, rows=16000).collect()
    sizes = {s: sum(r.source == s for r in mixed) for s in ("big", None, "absent")}
    assert sizes["absent"] == 0 and sizes["big"] == pytest.approx(4000, rel=0.06) and sizes[None] == pytest.approx(12000, rel=0.04)
    copies = {}
    for r in mixed:
        copies.setdefault(r.doc_id, []).append(r.copy)
    assert all(sorted(c) == list(range(1, len(c) + 1)) for c in copies.values())
    # Poisson: the variance of the copies equals their mean (6 for the null source).
    n = [len(copies.get(k, [])) for k in range(0, 8000, 4)]
    mean = sum(n) / len(n)
    assert sum((x - mean) ** 2 for x in n) / len(n) == pytest.approx(mean, rel=0.15)
    with pytest.raises(ValueError):
        source_mixing.mix_sources(docs, weights, copy_column="text")
    assert source_mixing.mix_sources(docs.limit(0), weights).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    chain = [(k, k + 1) for k in range(40)]
    star = [(100, 100 + k) for k in range(1, 50)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (None, 3), (500, 501), (501, 500)], "a long, b long")
    got = {r.node: r.component for r in components.connected_components(links).collect()}
    assert got == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 150)} | {500: 500, 501: 500}
    assert components.connected_components(links.limit(0)).count() == 0
