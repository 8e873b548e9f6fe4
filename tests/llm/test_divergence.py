import re
from collections import Counter, defaultdict

import pytest

from riskfold.llm.divergence import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, p int"


def brute_force(rows, min_docs, top):
    """All pairs and terms in plain integers."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        counts[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        groups = {s: c for (x, s), c in counts.items() if x == lang}

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p = {s: shares(c) for s, c in groups.items()}
        q = shares(sum(groups.values(), Counter()))
        for s in groups:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in kept), o) for o in groups if o != s]
            terms = [(-((p[s][t] - q[t]) ** 2 // (p[s][t] + q[t])), t) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:top])):
                out |= {(lang, s, part, item, -value, k) for k, (value, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("blocks", [(32, 4096), (2, 3)])
def test_equals_plain_integers_with_any_blocks(spark, blocks):
    words = "alpha Beta gamma delta ÉTÉ été épsilon zeta eta theta".split()
    rows = [(i, " ".join(words[(i * k + k * k) % (3 + i % 8)] for k in range(1, 2 + i % 13)), "en" if i % 3 else "fr", f"s{i % 7}", "x", i) for i in range(120)]
    rows += [(900, None, "en", "silent", None, None), (901, "alpha alpha", None, None, None, None), (902, "12 34", "de", "a", None, 1), (903, "", "de", "b", None, 1), rows[5], rows[5]]
    found = source_divergence(spark.createDataFrame(rows, SCHEMA), min_docs=4, top_terms=3, group_block=blocks[0], term_block=blocks[1]).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == brute_force(rows, 4, 3)


def test_a_very_long_text_and_an_empty_table(spark):
    rows = [(1, "word " * 300_000, "en", "a", None, None), (2, "word other", "en", "b", None, None)]
    found = source_divergence(spark.createDataFrame(rows, SCHEMA), min_docs=1)
    assert {tuple(r) for r in found.collect()} == brute_force(rows, 1, 10)
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
