"""Removing lines that repeat an earlier line exactly or within a few edits, over all documents.

Lines are joined by edit distance through shared segments. A line is cut into
one segment more than the edits allowed, so any other line within that distance
holds at least one segment unchanged. For every length the other line may have,
the place where a segment can stand is known up to a few characters, so each
line probes only those substrings. Lines that share a segment are then compared
by an edit distance that stops beyond the threshold. Everything here is built-in
column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloader.llm.bloom import build_filter
from lakeloader.llm.frames import stored, without

MAX_EDITS = 1
# Shorter lines are near too many others; they only count as repeats when equal.
LEAST_CHARS = 20
FILTER_BITS = 2**19
SPACES = " \t\n\x0b\f\r"


def segment_keys(line: Column, max_edits: int) -> Column:
    """Hashes of the line's own segments (``own``) and of the substrings that may be segments of shorter lines."""
    length, parts = F.length(line), max_edits + 1
    keys = []
    for shorter in range(max_edits + 1):
        other = length - shorter
        for part in range(parts):
            start, end = F.floor(other * part / parts).cast("int"), F.floor(other * (part + 1) / parts).cast("int")
            for shift in range(max(-part, shorter - max_edits + part), min(part, shorter + max_edits - part) + 1):
                key = F.xxhash64(other, F.lit(part), F.substring(line, start + shift + 1, end - start))
                keys.append(F.struct(key.alias("key"), F.lit(shorter == 0 and shift == 0).alias("own")))
    return F.array(*keys)


def near_lines(lines: DataFrame, max_edits: int = MAX_EDITS, least_chars: int = LEAST_CHARS) -> DataFrame:
    """``a, b`` (both ways) for all different lines within ``max_edits`` edits, from ``line_key, line`` rows.

    Repeated rows count once. No pair is written before its distance is known.
    """
    long = lines.where(F.length("line") >= least_chars)
    keyed = long.select("line_key", "line", segment_keys(F.col("line"), max_edits).alias("keys"))
    shared = stored(
        keyed.select("line_key", F.inline("keys"))
        .groupBy("key").agg(F.min("line_key").alias("low"), F.max("line_key").alias("high"), F.max("own").alias("own"))
        .where("low < high and own").select("key"),
        "shared-segments",
    )
    maybe = build_filter(shared, "key", FILTER_BITS)
    rows = keyed.select("line_key", "line", F.inline(F.filter("keys", lambda k: maybe.contains(k["key"])))).distinct()
    rows = stored(rows.join(shared, "key"), "lines-by-segment")
    a = rows.where("own").select("key", F.col("line_key").alias("a"), F.col("line").alias("line_a"))
    b = rows.select("key", F.col("line_key").alias("b"), F.col("line").alias("line_b"))
    near = F.levenshtein("line_a", "line_b", max_edits) >= 0
    pairs = stored(a.join(b, (a["key"] == b["key"]) & (F.col("a") != F.col("b")) & near).select("a", "b").distinct(), "near-lines")
    return pairs.union(pairs.select("b", "a")).distinct()


def remove_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", max_edits: int = MAX_EDITS) -> DataFrame:
    """The documents, their text without repeated lines, with ``n_lines, n_removed, n_links, class_id`` added or replaced.

    Of equal lines the first stays: by document id (NULL first), a hash of the
    text, and position. A line with another form within ``max_edits`` edits that
    stands earlier goes too. White space around a line does not count, and lines
    without a word stay. ``n_links`` is the number of near forms that the
    document's lines have. ``class_id`` is the smallest id of a document that holds
    an earlier form of a removed line, or the document's own id. Rows equal in id
    and text count as one document. NULL text stays NULL and has no lines.
    """
    plain = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    lines = (
        plain.select("doc_id", "text_key", F.posexplode(F.split("text", "\n")).alias("position", "line"))
        .withColumn("line", F.btrim("line", F.lit(SPACES))).where("line != ''")
        .withColumn("line_key", F.xxhash64("line"))
    )
    place = F.struct("doc_id", "text_key", "position")
    places = lines.select("line_key", place.alias("place"))
    firsts = stored(places.groupBy("line_key").agg(F.min("place").alias("first"), F.max("place").alias("last")), "first-lines")
    near = near_lines(lines.select("line_key", "line"), max_edits)
    earlier = stored(
        near.join(firsts, near["b"] == firsts["line_key"]).groupBy("a").agg(F.min("first").alias("near_first"), F.count("*").alias("links")), "near-firsts"
    )
    repeated = stored(
        firsts.join(earlier, firsts["line_key"] == earlier["a"], "left")
        .where("first != last or links > 0")
        .select("line_key", "first", F.coalesce(F.col("near_first") < F.col("first"), F.lit(False)).alias("late"),
                F.least("first", "near_first").alias("origin"), F.coalesce("links", F.lit(0)).alias("links")),
        "repeated-lines",
    )
    gone = F.col("late") | (F.col("place") != F.col("first"))
    changes = stored(
        places.join(repeated, "line_key").groupBy("place.doc_id", "place.text_key")
        .agg(F.collect_set(F.when(gone, F.col("place.position"))).alias("gone"), F.min(F.when(gone, F.col("origin.doc_id"))).alias("origin"), F.sum("links").alias("links")),
        "changed-lines",
    ).toDF("c_id", "c_key", "gone", "origin", "links")
    added = ["n_lines", "n_removed", "n_links", "class_id"]
    rest = without(docs, added)
    row = F.struct(*[rest[f"`{c}`"] for c in rest.columns])
    rows = rest.select(row.alias("row"), F.col(doc_id).cast("long").alias("id"), F.xxhash64(text).alias("key"))
    # A sorted join at every size: the changes grow with the texts, and small inputs then show what large ones cost.
    rows = rows.join(changes.hint("merge"), F.col("id").eqNullSafe(F.col("c_id")) & (F.col("key") == F.col("c_key")), "left")
    old = F.col(f"row.`{text}`")
    removed = F.coalesce(F.size("gone"), F.lit(0))
    kept = F.array_join(F.filter(F.split(old, "\n"), lambda line, i: ~F.array_contains("gone", i)), "\n")
    new = F.when(removed > 0, kept).otherwise(old)
    with_word = F.size(F.filter(F.split(old, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != ""))
    return rows.select(
        *[new.alias(c) if c == text else F.col(f"row.`{c}`") for c in rest.columns],
        F.coalesce(with_word, F.lit(0)).cast("long").alias("n_lines"),
        removed.cast("long").alias("n_removed"),
        F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce("origin", "id").alias("class_id"),
    )
