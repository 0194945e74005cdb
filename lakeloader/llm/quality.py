"""Quality rules for documents: measures of a text alone, and lines that a host repeats across its documents.

A line that stands in many different documents of one host is boilerplate.
Such lines are cut out of the texts, and a document is rejected when little else is left of it.
Everything here is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloader.llm.bloom import BloomFilter, build_filter
from lakeloader.llm.frames import let, stored, without

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20

# A host's line is boilerplate when it stands in more documents than both limits.
LEAST_DOCUMENTS = 20
HOST_PERMILLE = 5
# A document is depleted when boilerplate lines hold more of its characters than this.
DEPLETED_PERCENT = 95
# Size of the filter that keeps documents without boilerplate out of the shuffle; a full filter only costs time.
FILTER_BITS = 2**18

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def words_of(text: Column) -> Column:
    """The words of a text: runs of characters other than space and the control characters 9 to 13."""
    inner = F.btrim(text, F.lit(SPACES))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"[ \t\n\x0B\f\r]+"))


def repeated_lines(text: Column) -> Column:
    """How many lines that hold a word equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of ``WINDOW`` words that occurs at least twice, the first occurrence included."""

    def covered(placed: Column) -> Column:
        same = lambda window, other: F.coalesce(F.get(placed, other)["window"] == window["window"], F.lit(False))
        starts = F.sort_array(F.transform(F.filter(placed, lambda w, i: same(w, i - 1) | same(w, i + 1)), lambda w: w["start"]))
        zero = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("total"))
        return F.aggregate(
            starts, zero,
            lambda state, start: F.struct(start.alias("last"), (state["total"] + F.least(F.lit(WINDOW), start - state["last"])).alias("total")),
            lambda state: state["total"],
        )

    def count(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda window, i: F.struct(window.alias("window"), i.alias("start"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(let(placed, covered))

    windows = F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW + 1), lambda at: F.xxhash64(F.slice(words, at, WINDOW)))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(let(windows, count))


def measure(text: Column) -> Column:
    """The ``MEASURES`` of a text as a struct of longs; a NULL text has no words."""

    def of(words: Column) -> Column:
        values = [
            F.size(words),
            F.length(F.translate(text, SPACES, "")),
            F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
            repeated_lines(text),
            repeated_words(words),
        ]
        return F.struct(*[F.coalesce(value, F.lit(0)).cast("long").alias(name) for name, value in zip(MEASURES, values)])

    return let(words_of(F.coalesce(text, F.lit(""))), of)


def _line_keys(text: Column) -> Column:
    """The lines of a text that hold a word as ``line`` (a hash of the line in lower case, digits alike), ``chars`` and ``place``."""

    def keyed(line: Column, place: Column) -> Column:
        key = F.xxhash64(F.translate(F.lower(line), "123456789", "000000000"))
        return F.struct(key.alias("line"), F.length(line).alias("chars"), place.alias("place"))

    lines = F.transform(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)))
    return F.filter(F.transform(lines, keyed), lambda line: line["chars"] > 0)


def frequent_lines(lines: DataFrame, texts_per_host: DataFrame) -> DataFrame:
    """``host, line`` of every boilerplate line, from rows with ``host, text_key, line``. Copies of one text count once."""
    counts = lines.select("host", "line", "text_key").distinct().groupBy("host", "line").agg(F.count("*").alias("documents"))
    limit = F.greatest(F.lit(LEAST_DOCUMENTS), F.col("texts") * HOST_PERMILLE / 1000)
    return (
        counts.where(F.col("documents") > LEAST_DOCUMENTS)
        .join(texts_per_host, counts["host"].eqNullSafe(texts_per_host["of_host"]))
        .where(F.col("documents") > limit)
        .select("host", "line")
    )


def _host_and_text(text: str, host: str) -> list[Column]:
    return [F.col(host).cast("string").alias("host"), F.xxhash64(text).alias("text_key")]


def boilerplate_in_documents(docs: DataFrame, text: str = "text", host: str = "source") -> tuple[DataFrame, BloomFilter]:
    """``b_host, b_key, places, chars`` for every text of a host that holds boilerplate lines, and a filter of those lines.

    ``places`` are the numbers of those lines in the text, and ``chars`` is how many characters they have.
    """
    lines = docs.select(*_host_and_text(text, host), F.inline(_line_keys(F.col(text))))
    texts = docs.select(*_host_and_text(text, host)).distinct().groupBy(F.col("host").alias("of_host")).agg(F.count("*").alias("texts"))
    frequent = stored(frequent_lines(lines, texts), "frequent-lines").toDF("f_host", "f_line")
    known = build_filter(frequent.select(F.xxhash64("f_host", "f_line").alias("key")), "key", FILTER_BITS)
    maybe = lines.where(known.contains(F.xxhash64("host", "line")))
    found = maybe.join(frequent, F.col("host").eqNullSafe(F.col("f_host")) & (F.col("line") == F.col("f_line")))
    totals = (
        found.select("host", "text_key", "place", "chars").distinct()
        .groupBy(F.col("host").alias("b_host"), F.col("text_key").alias("b_key")).agg(F.collect_list("place").alias("places"), F.sum("chars").alias("chars"))
    )
    return stored(totals, "boilerplate"), known


def _cut_boilerplate(rows: DataFrame, boilerplate: tuple[DataFrame, BloomFilter], text: str) -> DataFrame:
    """``row, found, cut, chars, depleted`` from ``row, found, host, text_key``: ``cut`` is the text without its host's boilerplate lines.

    Only documents that the filter may find such a line in are joined.
    """
    places, known = boilerplate
    old = F.col(f"row.`{text}`")
    maybe = F.coalesce(F.exists(_line_keys(old), lambda line: known.contains(F.xxhash64(F.col("host"), line["line"]))), F.lit(False))
    # A sorted join at every size: the places grow with the texts, and small inputs then show what large ones cost.
    joined = rows.where(maybe).join(places.hint("merge"), F.col("host").eqNullSafe(F.col("b_host")) & (F.col("text_key") == F.col("b_key")), "left")
    left = F.array_join(F.filter(F.split(old, "\n"), lambda line, place: ~F.array_contains("places", place)), "\n")
    depleted = F.coalesce(100 * F.col("chars") > DEPLETED_PERCENT * F.col("found.word_chars"), F.lit(False))
    cut = joined.select("row", "found", F.when(F.col("places").isNull(), old).otherwise(left).alias("cut"), F.coalesce("chars", F.lit(0)).alias("chars"), depleted.alias("depleted"))
    return cut.union(rows.where(~maybe).select("row", "found", old, F.lit(0).cast("long"), F.lit(False)))


def _fails(measured: Column) -> Column:
    return (measured["n_words"] < LEAST_WORDS) | (100 * measured["n_repeat_words"] > MOST_REPEATED_PERCENT * measured["n_words"])


def _measured(docs: DataFrame, rest: DataFrame, text: str, host: str) -> DataFrame:
    """``row`` (the columns of ``rest``), ``found`` (the measures), ``host`` and ``text_key`` of every document."""
    row = F.struct(*[rest[f"`{c}`"] for c in rest.columns]).alias("row")
    return docs.select(row, measure(F.col(text)).alias("found"), *_host_and_text(text, host))


def _with_cut_text(names: list[str], text: str) -> list[Column]:
    return [F.col("cut").alias(c) if c == text else F.col(f"row.`{c}`") for c in names]


def judge_documents(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The documents without their hosts' boilerplate lines, with the ``MEASURES``, ``boilerplate_chars``, ``base_failed`` and ``kept`` added or replaced.

    The measures are those of the whole text, before lines are cut.
    ``base_failed``: fewer than ``LEAST_WORDS`` words, or more than
    ``MOST_REPEATED_PERCENT`` per cent of them in repeated windows. ``kept``: not
    ``base_failed`` and not depleted by its host's boilerplate lines. NULL text
    stays NULL and has no words; documents without a host form one host.
    """
    rest = without(docs, [*MEASURES, "boilerplate_chars", "base_failed", "kept"])
    cut = _cut_boilerplate(_measured(docs, rest, text, host), boilerplate_in_documents(docs, text, host), text)
    failed = _fails(F.col("found"))
    return cut.select(
        *_with_cut_text(rest.columns, text), "found.*", F.col("chars").alias("boilerplate_chars"), failed.alias("base_failed"), (~failed & ~F.col("depleted")).alias("kept")
    )


def keep_good_documents(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The documents that ``judge_documents`` keeps, without their hosts' boilerplate lines."""
    good = _measured(docs, docs, text, host).where(~_fails(F.col("found")))
    return _cut_boilerplate(good, boilerplate_in_documents(docs, text, host), text).where(~F.col("depleted")).select(*_with_cut_text(docs.columns, text))
