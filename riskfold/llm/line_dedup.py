"""One line of each group of nearly equal lines, over all documents.

1. Equal lines (trimmed, in lower case) share one hash from here on.
2. A line's character shingles are hashed once each and sorted.  The hashes fall into 16
   ranges; each range's smallest value and the four after it make a band, which agrees as
   often as five MinHash values do.  Long lines use only shingles that begin after
   something other than a letter; lines of middling length have both signatures.
3. Lines that collide are paired with the smallest of their bucket, and the pair's
   character shingles are compared exactly.  Lines that differ from it are then paired
   with the largest.  Connected components of the similar pairs are groups.
4. In buckets that still hold several groups, all lines of different groups are paired.
   A few bits for each line rule out most of these pairs, the others are compared
   exactly: first the closest lines of any two groups, then those of groups still apart.
5. The first line of each group stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.llm.components import connected_components
from riskfold.llm.storage import with_size_check, written

BAND_BITS, ROWS = 4, 5
# From this length on, the shingles behind blanks, digits and signs are enough for a signature.
LONG_LINE = 120
# A line's shingles set bits in this many numbers of 64 bits: enough for lines of some hundred characters.
BIT_WORDS = 16
# Larger buckets are compared in tiles of this many lines a side.
TILE_LINES = 2000


def _lines(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(id, text_key, number, line, key) of every line that isn't blank."""
    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_key"), F.posexplode(F.split(text_column, "\n", -1)).alias("number", "line"))
    return rows.where(F.trim("line") != "").withColumn("line", F.lower(F.trim("line"))).withColumn("key", F.xxhash64("line"))


def _shingles(x: str, width: int) -> Column:
    """Hashes of the distinct runs of ``width`` characters of a line, sorted; a shorter line is one run.

    Four bytes a character let a run be cut without counting from the line's start.
    """
    starts = F.sequence(F.lit(0), F.greatest(F.length(x) - width, F.lit(0)))
    # The outer array makes Spark encode the line once, not for every run.
    encoded = F.array(F.encode(x, "UTF-32"))
    runs = F.transform(encoded, lambda line: F.transform(starts, lambda i: F.xxhash64(F.substring(line, 4 * i + 1, F.lit(4 * width)))))[0]
    return F.sort_array(F.array_distinct(runs))


def _signatures(lines: DataFrame, width: int, threshold: float) -> DataFrame:
    """(key, band) of the lines: those that share a band may be similar."""
    # The blank in front lets the line's first run count too.
    some = F.regexp_extract_all(F.concat(F.lit(" "), "line"), F.lit(f"(?s)[^a-z](?=(.{{{width}}}))"), 1)
    some = F.sort_array(F.array_distinct(F.transform(some, lambda x: F.xxhash64(x))))
    # Similar lines differ in length by the threshold at most, so that they have one kind in common.
    kinds = F.array(F.when(F.length("line") <= LONG_LINE / threshold, _shingles("line", width)), F.when(F.length("line") >= LONG_LINE, some))
    hashed = lines.select("key", F.explode(kinds).alias("h"))
    # One row a value: comparing neighbours in rows is compiled, in array functions it is not.
    values = hashed.select("key", "h", F.posexplode("h").alias("i", "value"))

    def band(x: Column) -> Column:
        return F.shiftright(x, 64 - BAND_BITS)

    # A range begins here, with enough values left for a whole band.
    starts = (F.col("i") == 0) | ((band(F.get("h", F.col("i") - 1)) != band(F.col("value"))) & (F.col("i") <= F.size("h") - ROWS))
    return values.where(starts).select("key", F.xxhash64(F.slice("h", F.col("i") + 1, F.lit(ROWS))).alias("band"))


def _compared(pairs: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """``pairs`` (key, other) with the ``jaccard`` similarity of their lines.

    A line has at most one partner for each band, so its partners fit in one row
    and its own shingles are cut once.
    """
    others = pairs.join(texts.select(F.col("key").alias("other"), F.col("line").alias("other_line")), "other")
    partners = others.groupBy("key").agg(F.collect_list(F.struct("other", "other_line")).alias("partners"))
    own = partners.join(texts, "key").select("key", _shingles("line", width).alias("x"), "partners")
    sides = own.select("key", "x", F.inline("partners"))
    sets = sides.select("key", "other", "x", _shingles("other_line", width).alias("y"))
    both = sets.select("key", "other", F.size("x").alias("x"), F.size("y").alias("y"), F.size(F.array_intersect("x", "y")).alias("both"))
    return both.select("key", "other", (F.col("both") / (F.col("x") + F.col("y") - F.col("both"))).alias("jaccard"))


def _with_bits(texts: DataFrame, width: int) -> DataFrame:
    """(key, size, bits...) of the lines' shingles.

    Two lines differ in at least as many shingles as in bits.
    """
    values = texts.select("key", F.explode(_shingles("line", width)).alias("value"))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright("value", 8).bitwiseAND(63).cast("int"))
    words = [F.coalesce(F.bit_or(F.when(F.col("value").bitwiseAND(BIT_WORDS - 1) == i, one)), F.lit(0)).alias(f"bits_{i}") for i in range(BIT_WORDS)]
    return values.groupBy("key").agg(F.count("*").alias("size"), *words)


def _unlinked(buckets: DataFrame, groups: DataFrame, texts: DataFrame, threshold: float, width: int) -> DataFrame:
    """Pairs of lines that share a bucket but no group and may be similar.

    ``buckets`` has (low, high, key): a bucket is named after its ends.  The pairs are
    (a, b, a_group, b_group, size, differing): the shingles of both lines, and the share of them that surely differ.
    """
    members = buckets.select("low", "high", "key").union(buckets.select("low", "high", "low")).distinct()
    members = members.join(groups, F.col("key") == F.col("node"), "left").select("low", "high", "key", F.coalesce("component", "key").alias("line_group"))
    members = written(members, "members")
    mixed = members.groupBy("low", "high").agg(F.min("line_group").alias("least"), F.max("line_group").alias("most"), F.ceil(F.count("*") / TILE_LINES).alias("blocks"))
    members = written(members.join(written(mixed.where("least < most").drop("least", "most"), "mixed"), ["low", "high"]), "mixed-members")
    bits = written(_with_bits(texts.join(members.select("key").distinct(), "key"), width), "line-bits")

    block, other = F.pmod(F.xxhash64("key"), F.col("blocks")), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    tiles = members.join(bits, "key").select("*", block.alias("block"), other.alias("other"))
    tiles = written(tiles.withColumns({"tile_a": F.least("block", "other"), "tile_b": F.greatest("block", "other")}).drop("blocks", "other"), "tiles")
    tile = ["low", "high", "tile_a", "tile_b"]
    left = tiles.where("block = tile_a").select(*tile, *(F.col(c).alias(f"a_{c}") for c in tiles.columns if c not in tile))
    pairs = left.join(tiles.where("block = tile_b"), tile).where("a_line_group <> line_group AND (tile_a < tile_b OR a_key < key)")
    bits = F.expr(" + ".join(f"bit_count(bits_{i} ^ a_bits_{i})" for i in range(BIT_WORDS)))
    size = F.col("size") + F.col("a_size")
    differing = F.greatest(bits, F.abs(F.col("size") - F.col("a_size"))) / size
    pairs = pairs.select(F.col("a_key").alias("a"), F.col("key").alias("b"), F.col("a_line_group").alias("a_group"), F.col("line_group").alias("b_group"), size.alias("size"), differing.alias("differing"))
    return written(pairs.where(F.col("differing") <= (1 - threshold) / (1 + threshold) + 1e-9).distinct(), "unlinked")


def _linked_groups(pairs: DataFrame, texts: DataFrame, threshold: float, width: int) -> DataFrame:
    """Links (a, b) between the groups of those ``pairs`` whose lines are similar enough."""
    # The pairs are few bytes but much work, so they are spread over all tasks.
    both = pairs.repartition("a", "b").join(texts.select(F.col("key").alias("a"), F.col("line").alias("x")), "a").join(texts.select(F.col("key").alias("b"), F.col("line").alias("y")), "b")
    # The Jaccard similarity reaches the threshold; written so that each line's shingles are cut once.
    similar = F.size(F.array_intersect(_shingles("x", width), _shingles("y", width))) * (1 + threshold) >= threshold * F.col("size") - 1e-9
    return both.where(similar).select(F.col("a_group").alias("a"), F.col("b_group").alias("b")).distinct()


def _groups(lines: DataFrame, threshold: float, width: int) -> DataFrame:
    """(node, component) of the distinct lines' keys that are similar to others, directly or over other lines."""
    signatures = written(_signatures(lines, width, threshold), "signatures")
    ends = with_size_check(written(signatures.groupBy("band").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low < high"), "ends"))
    pairs = written(signatures.join(ends, "band").where("key <> low").select("key", "low", "high").distinct(), "pairs")
    wanted = with_size_check(written(pairs.select(F.explode(F.array("key", "low", "high")).alias("key")).distinct(), "wanted"))
    texts = written(lines.select("key", "line").join(wanted, "key", "left_semi").distinct(), "line-texts")
    first = written(_compared(pairs.select("key", F.col("low").alias("other")).distinct(), texts, width), "compared")
    missed = first.where(F.col("jaccard") < threshold).select("key", F.col("other").alias("low"))
    # Written too: a filter on the similarity would be pushed below it and cut all shingles several times.
    second = written(_compared(pairs.join(missed, ["key", "low"]).where("key <> high").select("key", F.col("high").alias("other")).distinct(), texts, width), "compared")
    links = first.union(second).where(F.col("jaccard") >= threshold).select(F.col("key").alias("a"), F.col("other").alias("b"))
    groups = written(connected_components(links), "groups")

    unlinked = _unlinked(pairs, groups, texts, threshold, width)
    if unlinked.isEmpty():
        return groups
    sides = F.least("a_group", "b_group").alias("low"), F.greatest("a_group", "b_group").alias("high")
    closest = unlinked.groupBy(*sides).agg(F.min(F.struct("differing", "a", "b", "a_group", "b_group", "size")).alias("pair"))
    closest = written(closest.select("pair.*"), "closest")
    links = written(_linked_groups(closest, texts, threshold, width), "group-links")
    joined = written(connected_components(links), "joined")
    for side in ("a_group", "b_group"):
        now = joined.select(F.col("node").alias(side), F.col("component").alias(f"{side}_now"))
        unlinked = unlinked.join(now, side, "left").withColumn(f"{side}_now", F.coalesce(f"{side}_now", side))
    rest = unlinked.where("a_group_now <> b_group_now").join(closest, ["a", "b"], "left_anti")
    joined = written(connected_components(links.union(_linked_groups(rest, texts, threshold, width))), "joined")
    # A line without a group was one of its own.
    groups = groups.union(joined.select("node", F.col("node").alias("component")).join(groups, "node", "left_anti"))
    whole = joined.select(F.col("node").alias("component"), F.col("component").alias("whole"))
    return written(groups.join(whole, "component", "left").select("node", F.coalesce("whole", "component").alias("component")), "groups")


def repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = 0.8, width: int = 5) -> DataFrame:
    """(id, text_key, removed_lines) of the rows of ``docs`` with lines that an earlier line nearly equals.

    ``removed_lines`` holds line numbers from 0.  Of each group of lines with a
    Jaccard similarity of at least ``threshold`` on ``width`` characters, directly or
    over other lines, the one with the smallest id and number stays; a null id counts
    as the smallest.  Blank lines always stay.  Null and empty texts have no lines.
    Rows with the same id and text are one document.
    """
    lines = _lines(docs, id_column, text_column)
    groups = _groups(lines, threshold, width)
    places = lines.select("id", "text_key", "number", "key").join(groups, F.col("key") == F.col("node"), "left")
    places = written(places.select("id", "text_key", "number", F.coalesce("component", "key").alias("line_group")), "places")
    place = F.struct("id", "text_key", "number")
    first = places.groupBy("line_group").agg(F.min(place).alias("first"), F.max(place).alias("last")).where(~F.col("first").eqNullSafe(F.col("last")))
    # Written first, so that the join can split the places of a very common line.
    first = written(first.select("line_group", "first"), "first-places")
    again = places.join(first, "line_group").where(~place.eqNullSafe(F.col("first")))
    return again.groupBy("id", "text_key").agg(F.sort_array(F.collect_set("number")).alias("removed_lines")).withColumnRenamed("id", id_column)


def dedup_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **limits: float) -> DataFrame:
    """``docs`` without the lines that :func:`repeated_lines` names; all rows and other columns stay."""
    removed = written(repeated_lines(docs, id_column, text_column, **limits), "removed")
    same = docs[id_column].eqNullSafe(removed[id_column]) & (F.xxhash64(docs[text_column]) == removed.text_key)
    rest = F.filter(F.split(docs[text_column], "\n", -1), lambda _, i: ~F.array_contains(removed.removed_lines, i))
    text = F.when(removed.removed_lines.isNotNull(), F.array_join(rest, "\n")).otherwise(docs[text_column]).alias(text_column)
    return docs.join(removed, same, "left").select(*(text if x == text_column else docs[x] for x in docs.columns))
