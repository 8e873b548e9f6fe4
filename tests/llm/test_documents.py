"""Document-level operators against plain Python on small texts made up for the tests."""

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskfold.llm import decontamination, license_scan, line_dedup, lm_scoring, ngram_join, passages, quality, tokens

SCHEMA = "doc_id long, text string, source string, key string, id string"
WORDS = [a + b for a in "bdfgklmnprst" for b in ("a", "ei", "on", "ur", "is", "el")]


def _text(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(WORDS) for _ in range(n))


def _frame(spark, rows, partitions=3):
    """Rows of (doc_id, text) with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "s", "k", "x") for i, t in rows], SCHEMA).repartition(partitions)


def _tokens(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())


def _ngrams(text, n=5):
    words = _tokens(text)
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def _jaccard(a, b):
    return len(a & b) / len(a | b) if a | b else 0.0


ODD = [(900, None), (901, ""), (902, " \n "), (903, "two words"), (904, "two words"), (None, _text(77, 60)), (905, _text(78, 20_000))]


@pytest.fixture(scope="module")
def near_copies(spark):
    rows = list(ODD)
    for k in range(12):
        words = _text(k, 80).split()
        rows.append((10 * k, " ".join(words)))
        for c in range(1, 4):
            changed = list(words)
            for place in random.Random(100 * k + c).sample(range(80), c - 1):
                changed[place] = f"new{c}"
            rows.append((10 * k + c, " ".join(changed)))
    return [*rows, rows[-1]]


def test_near_duplicates_equal_all_pairs(spark, near_copies):
    got = ngram_join.ngram_join(_frame(spark, near_copies)).collect()
    sets = [(i, _ngrams(t)) for i, t in near_copies]
    links = {k: 0 for k in range(len(sets))}
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a][1] and _jaccard(sets[a][1], sets[b][1]) >= 0.8:
            links[a] += 1
            links[b] += 1
    key = lambda x: (x[0] is None, x)
    assert sorted(((r.doc_id, r.n_links) for r in got), key=key) == sorted(((sets[k][0], n) for k, n in links.items()), key=key)
    classes = {r.doc_id: r.class_id for r in got}
    assert classes[904] == 903 and classes[901] == 901 and classes[11] == 10 and classes[None] is None


def test_pruning_keeps_pairs_that_may_reach_the_threshold():
    least = ngram_join.least_matches(0.8, 1e-4)
    assert 0 < least[20] < 16 and least[100] > least[20] * 4
    assert least[100] < 80


def test_passage_inside_other_texts_is_found_with_its_place(spark):
    shared = _text("shared", 60)
    rows = [(k, f"{_text(k, 30 + k)} {shared} {_text(k + 50, 40)}") for k in range(6)] + [(50 + k, _text(500 + k, 120)) for k in range(6)] + ODD[:3]
    got = passages.repeated_passages(_frame(spark, rows)).collect()
    assert {r.doc_id for r in got} == set(range(6))
    for r in got:
        assert abs(r.start_word - (30 + r.doc_id)) <= 5 and abs(r.end_word - (90 + r.doc_id)) <= 5
        assert (r.class_id, r.n_documents, r.removed) == (0, 6, r.doc_id != 0)


def test_passage_is_found_although_other_texts_hold_single_phrases_of_it(spark):
    shared = _text("shared", 60)
    words = shared.split()
    # Each phrase of the passage stands alone in several texts, one of which has the smallest hash of nearly every bucket.
    rows = [(1, f"{_text(1, 40)} {shared} {_text(2, 40)}"), (2, f"{_text(3, 40)} {shared} {_text(4, 40)}")]
    for copy in range(40):
        phrases = [" ".join([*words[k : k + 5], _text(f"{copy} {k}", 9)]) for k in range(56)]
        rows.append((100 + copy, " ".join(phrases)))
    got = {r.doc_id: (r.class_id, r.removed) for r in passages.repeated_passages(_frame(spark, rows)).collect()}
    assert got == {1: (1, False), 2: (1, True)}


def test_near_copies_are_found_although_other_texts_hold_single_phrases_of_them(spark):
    rows, phrases = [], []
    for pair in range(8):
        words = _text(f"near {pair}", 54).split()
        phrases += [words[k : k + 5] for k in range(50)]
        for side in (0, 1):
            rows.append((2 * pair + side, f"{_text(f'{pair} {side}', 40)} {' '.join(words)} {_text(f'{side} {pair}', 40)}"))
            words[27] = "changed"
    for copy in range(40):
        rows.append((100 + copy, " ".join(" ".join([*x, _text(f"{copy} {k}", 9)]) for k, x in enumerate(phrases))))
    got = {r.doc_id: r.class_id for r in passages.repeated_passages(_frame(spark, rows)).collect()}
    assert got == {k: k - k % 2 for k in range(16)}


def _spans(a, b):
    grams = [tokens.ngrams(w, np.array([0, len(w)]), 5)[0] for w in map(tokens.word_hashes, (a, b))]
    return passages.matching_spans(*grams, 5, 50, 0.8)


def test_neighbouring_passages_that_stand_apart_elsewhere_are_both_found():
    x, y = _text("x", 100), _text("y", 100)
    assert _spans(f"{x} {y}", f"{y} {_text('between', 300)} {x}") == [(0, 100, 400, 500), (100, 200, 0, 100)]


def test_long_passage_with_scattered_edits_is_found_whole():
    words = _text("long", 240).split()
    changed = [f"new{k}" if k % 40 == 20 else w for k, w in enumerate(words)]
    found = _spans(" ".join(words), " ".join(changed))
    assert sum(end - start for start, end, *_ in found) > 200


def test_copies_repeat_their_whole_text(spark):
    rows = [(1, _text(1, 70)), (2, _text(1, 70)), (2, _text(1, 70)), (3, _text(2, 49)), (4, _text(2, 49))]
    got = sorted((r.doc_id, r.start_word, r.end_word, r.removed) for r in passages.repeated_passages(_frame(spark, rows)).collect())
    assert got == [(1, 0, 70, False), (2, 0, 70, True), (2, 0, 70, True)]


def test_items_are_found_in_long_and_short_documents(spark):
    items = {k: _text(2000 + k, 8 + 9 * k) for k in range(8)}
    rows = [(k, f"{_text(k, 3000 * (k % 2) + 10)} {items[k]} {_text(k + 20, 15)}") for k in range(8)] + [(100 + k, _text(k + 300, 200)) for k in range(5)] + ODD
    questions = spark.createDataFrame([*items.items(), (50, None), (51, ""), (52, "too short")], "item_id long, text string")
    docs = _frame(spark, rows)
    got = decontamination.find_test_items(docs, questions).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(k, k) for k in range(8)]
    for r in got:
        assert r.containment == 1.0 and r.first_word == 3000 * (r.doc_id % 2) + 10
    clean = decontamination.without_test_items(docs, questions)
    assert clean.columns == docs.columns and clean.count() == len(rows) - 8
    assert decontamination.find_test_items(docs, questions.limit(0)).count() == 0


def test_one_of_nearly_equal_lines_stays(spark):
    line = "The quarterly report was published on Monday by the office of statistics in the capital"
    rows = [(1, f"First.\n{line}\n\nOwn words here, nothing else"), (2, f"{line}!\nSomething quite different stands here"), (3, f"  {line.upper()}\n"), *ODD[:3], (3, f"  {line.upper()}\n")]
    docs = _frame(spark, rows)
    got = {r.doc_id: r.removed_lines for r in line_dedup.repeated_lines(docs).collect()}
    assert got == {2: [0], 3: [0]}
    texts = {r.doc_id: r.text for r in line_dedup.dedup_lines(docs).collect()}
    assert texts[1] == rows[0][1] and texts[2] == "Something quite different stands here" and texts[3] == "" and texts[900] is None


def test_short_lines_with_one_edit_are_found(spark):
    lines = [_text(3000 + k, 5)[:32] for k in range(60)]
    rows = [(1, "\n".join(lines)), (2, "\n".join(line[:-1] + "#" for line in lines)), (3, "\n".join(_text(4000 + k, 5)[:32] for k in range(60)))]
    got = {r.doc_id: r.removed_lines for r in line_dedup.repeated_lines(_frame(spark, rows)).collect()}
    assert got == {2: list(range(60))}


def test_long_lines_with_one_edit_are_found_with_and_without_blanks(spark):
    lines = [_text(5000 + k, 40) for k in range(20)] + [_text(6000 + k, 60).replace(" ", "") for k in range(20)]
    rows = [(1, "\n".join(lines)), (2, "\n".join(line[:-1] + "#" for line in lines))]
    got = {r.doc_id: r.removed_lines for r in line_dedup.repeated_lines(_frame(spark, rows)).collect()}
    assert got == {2: list(range(40))}


def test_lines_similar_to_neither_end_of_their_bucket_are_found(spark):
    """Each family of lines is a chain: neighbours are similar, most other pairs are not."""
    lines = []
    for family in range(12):
        words = _text(7000 + family, 24).split()
        for k in range(8):
            words[3 * k] = _text(8000 + 10 * family + k, 1)[::-1]
            lines.append(" ".join(words))
    runs = [{line[i : i + 5] for i in range(len(line) - 4)} for line in lines]
    group = list(range(len(lines)))
    for a, b in itertools.combinations(range(len(lines)), 2):
        if group[a] != group[b] and _jaccard(runs[a], runs[b]) >= 0.8:
            group = [group[a] if x == group[b] else x for x in group]
    got = sorted(r.doc_id for r in line_dedup.repeated_lines(_frame(spark, list(enumerate(lines)))).collect())
    assert got == [i for i in range(len(lines)) if group.index(group[i]) < i]


def test_long_lines_that_share_half_their_text_are_told_apart_without_comparing_them(spark):
    half = _text("half", 50)
    lines = [(1, f"{half} {_text('one', 50)}"), (2, f"{half} {_text('two', 50)}"), (3, f"{half} {_text('one', 49)}")]
    texts = spark.createDataFrame(lines, "key long, line string")
    buckets = spark.createDataFrame([(1, 3, 2), (1, 3, 3)], "low long, high long, key long")
    groups = spark.createDataFrame([], "node long, component long")
    assert [(r.a, r.b) for r in line_dedup._unlinked(buckets, groups, texts, 0.8, 5).collect()] == [(1, 3)]


def test_quality_measures_and_shared_lines(spark):
    menu = "Home | News | #Contact"
    rows = [(k, f"{menu}\n{_text(k, 60)}") for k in range(30)]
    rows += [(100, f"{menu}\n" * 15 + _text(1000, 5)), (101, "à b\nà b\n c d\r\n c d\r\nà  b"), *ODD]
    got = {r.doc_id: r for r in quality.judge(_frame(spark, rows)).collect()}
    assert got[3].removed_lines == [0] and got[3].kept and got[3].n_symbols == 3
    assert not got[100].kept and got[100].base_failed
    odd = got[101]
    assert (odd.n_words, odd.word_chars, odd.n_dup_lines) == (10, 10, 2)
    words = rows[31][1].split()
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    assert odd.n_repeat_words == len({i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(3)})
    assert got[900].n_words == 0 and got[900].base_failed
    kept = {r.doc_id: r.text for r in quality.clean(_frame(spark, rows)).collect()}
    assert kept[3] == _text(3, 60) and 101 not in kept


def test_mostly_shared_lines_reject_a_document(spark):
    notice = _text("notice", 60)
    rows = [(k, f"{notice}\n{_text(k, 100 if k else 5)}") for k in range(20)]
    kept = {r.doc_id: r.kept for r in quality.judge(_frame(spark, rows)).collect()}
    assert kept == {k: k != 0 for k in range(20)}


def test_licence_notices_and_phrases(spark):
    rows = [(1, f"{_text(1, 10)} Released under the MIT License. {_text(2, 10)}"), (2, "General PUBLIC license; cc by. All rights reserved"), (3, "the mit of license under released"), *ODD]
    got = {r.doc_id: r for r in license_scan.scan_licenses(_frame(spark, rows)).collect()}
    assert (got[1].notice_words, got[1].notice_labels, got[1].notice_scores) == ([10], ["mit"], [1.0])
    assert got[2].phrase_words == [0, 3, 5] and got[2].phrase_labels == ["gpl", "cc-by", "reserved"]
    assert got[3].notice_labels == [] and got[900].n_words == 0 and got[900].phrase_words == []


def test_model_prefers_the_order_it_has_seen(spark):
    cycle = "one two three four five six seven eight".split()
    turn = lambda k, n: [cycle[(k + i) % 8] for i in range(n)]
    rows = [(k, " ".join(turn(k, 400))) for k in range(120)]
    mixed = turn(3, 200)
    random.Random(4).shuffle(mixed)
    rows += [(1000, " ".join(turn(5, 200))), (1001, " ".join(mixed)), *ODD[:3]]
    got = {r.doc_id: r for r in lm_scoring.score_documents(_frame(spark, rows, 1), share=2).collect()}
    assert got[1000].mean_log_likelihood > got[1001].mean_log_likelihood + 0.5
    assert got[900].log_likelihood == 0 and got[900].mean_log_likelihood is None


def test_unseen_words_score_below_clean_text(spark):
    rows = [(k, _text(k, 300)) for k in range(60)]
    # Made up for the test: random letters, as in corrupted text.
    pick = random.Random(9)
    rows.append((1000, " ".join("".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(300))))
    docs = _frame(spark, [*rows, *ODD[:3]], 2)
    got = {r.doc_id: r for r in lm_scoring.score_documents(docs).collect()}
    clean = [got[k].mean_log_likelihood for k in range(60)]
    assert got[1000].mean_log_likelihood < min(clean) - 1
    joined = {r.doc_id: r for r in lm_scoring.score_documents(docs, known=1000).collect()}
    assert all(joined[k].log_likelihood == pytest.approx(got[k].log_likelihood, rel=1e-3) for k in got)


def test_empty_tables_give_empty_results(spark):
    none = _frame(spark, [], 1)
    items = spark.createDataFrame([(1, _text(1, 20))], "item_id long, text string")
    for result in (
        ngram_join.ngram_join(none), passages.repeated_passages(none), decontamination.find_test_items(none, items), line_dedup.dedup_lines(none),
        quality.clean(none), license_scan.scan_licenses(none), lm_scoring.score_documents(none).where(F.lit(True)),
    ):
        assert result.count() == 0
