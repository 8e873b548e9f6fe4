import random
import re
import string

from pyspark.sql import functions as F

from riskfold.llm import queries
from riskfold.llm.secret_scan import ORDINARY, Format, infer_formats, labelled_credentials, likeliest, scan_secrets

SCHEMA = "doc_id long, text string, spans string, id int"


def base_spans(text):
    """The fixed patterns over the whole text."""
    assign = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    out = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in re.finditer(assign, text, re.ASCII) if len(m[2]) >= 12]
    for k, (kind, pattern, least) in enumerate((("access", "AKIA[A-Z0-9]+", 18), ("hex", "[0-9a-f]+", 16)), 1):
        out += [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if len(m[0]) >= least]
    return [x for _, _, x in sorted(out)]


def made_up(rng, kind):
    """A made-up credential or long word; none of them is real."""
    letters = {"hex": "0123456789abcdef", "access": string.ascii_uppercase + string.digits, "word": "etaoinshrdlu"}[kind]
    return ("AKIA" if kind == "access" else "") + "".join(rng.choices(letters, k=rng.randrange(16, 24)))


def test_fixed_patterns_equal_plain_python(spark):
    rng = random.Random(2)
    parts = ["password", "PassWd = '", "api_key:", "APIKEY  =", "token=", "ſecret=", "é", " ", "\n", "=", "AKIA", "AKIAAKIA", "0f", "word", "'", '"', "."]
    texts = ["".join(rng.choice([*parts, made_up(rng, rng.choice(["hex", "access", "word"]))]) for _ in range(rng.randrange(25))) for _ in range(400)]
    texts += ["", None, "token=secret =abcdefghijklmnop", "x" * 1_000_000 + " token: abcdefghijkl", "AKIA" * 5, "a" * 12]
    rows = [(k, x, "other", 1) for k, x in enumerate(texts)] + [(None, "secret=0123456789abcdef", None, None)] * 2
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = scan_secrets(docs, infer_formats(labelled_credentials(docs)))
    named = F.transform(F.filter("spans", lambda x: ~x.kind.startswith("like-")), lambda x: F.concat_ws(":", x.kind, x.start, x.end))
    result = sorted((str(r[0]), r[1]) for r in found.select("doc_id", named).collect())
    assert result == sorted((str(k), base_spans(x or "")) for k, x, *_ in rows)


def test_inferred_format_has_prefix_and_loop_and_tells_unseen_values_apart():
    rng = random.Random(1)
    access = Format([made_up(rng, "access") for _ in range(500)])
    assert access.states[0].next.keys() == {"A"}
    assert len(access.states) < 20
    formats = {"access": access, "hex": Format([made_up(rng, "hex") for _ in range(500)]), ORDINARY: Format([made_up(rng, "word") for _ in range(500)])}
    for kind in ("access", "hex"):
        tried = [likeliest(made_up(rng, kind), formats) for _ in range(300)]
        assert sum(lead > 1 and label == kind for lead, label in tried) >= 295
    assert sum(likeliest(made_up(rng, "word"), formats)[0] > 1 for _ in range(300)) <= 3


def test_values_with_a_known_format_are_found_without_a_pattern(spark):
    rng = random.Random(4)
    def key():
        return "".join(rng.choices(string.ascii_uppercase + string.digits, k=20))
    rows = [(k, f"token = {key()} {made_up(rng, 'word')}", None, None) for k in range(300)] + [(999, f"see {key()} {made_up(rng, 'word')}", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = scan_secrets(docs, infer_formats(labelled_credentials(docs))).where("doc_id = 999").first()
    assert [(x.kind, x.start, x.end) for x in found.spans] == [("like-assign", 4, 24)]


def test_query_on_an_empty_table(spark, scratch_dir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    assert queries.secret_places(spark, scratch_dir).count() == 0
