"""Personal data in texts, and the words around it that give it away.

Emails, IP addresses, card numbers and phone numbers are found by pattern. They
are the protected entities. A word that is hardly ever seen without one of them
nearby reveals it even when the entity itself is masked. How much a word tells is
their pointwise mutual information over all documents, as a share of the entity's
own information content: 1 means the word alone identifies the entity. Words above
the thresholds are replaced by their kind, or removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloader.llm.frames import stored
from lakeloader.llm.words import Places, Words, place_words, slices

# In the order in which spans that start together are listed.
KINDS = ["email", "ip", "card", "phone", "term"]
# Words this close to an entity, on either side, may reveal it.
NEAR_WORDS = 8
# Different texts in which a word must have been seen with an entity; copies of a text count once.
LEAST_TEXTS = 3
GENERALISE = 0.85
REMOVE = 0.95
FILTER_BITS = 2**22
FILTER_SHIFT = np.uint64(65 - FILTER_BITS.bit_length())

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
NOT_IN_TERMS = bytes(range(33, 65)) + b"[\\]^_`{|}~"

SPAN = "array<struct<start:int,end:int,kind:int>>"


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from the left: all that may precede an ``@`` since the last one, and a domain with a dot."""
    low, at = 0, text.find("@")
    while at >= 0:
        start = low + len(text[low:at].rstrip(LOCAL_PART))
        low = at + 1
        if start < at and (domain := DOMAIN.match(text, at)):
            yield start, domain.end()
            low = domain.end()
        at = text.find("@", low)


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def entities(text: str) -> list[tuple[int, int, int]]:
    """``(start, end, kind)`` of all personal data, by start and then kind. Positions are code points, ends exclusive."""
    found = [(start, end, 0) for start, end in emails(text)]
    if DIGIT.search(text):
        found += [(*m.span(), 1) for m in ADDRESS.finditer(text) if all(int(part[-4:]) <= 255 and len(part.lstrip("0")) <= 3 for part in m[0].split("."))]
        for kind, pattern, least, most in ((2, CARD, 14, 19), (3, PHONE, 10, 15)):
            for match in pattern.finditer(text):
                if match.end() - match.start() >= least:
                    digits = "".join(DIGIT.findall(match[0]))
                    if least <= len(digits) <= most and (kind == 3 or passes_luhn(digits)):
                        found.append((*match.span(), kind))
    return sorted(found, key=lambda span: (span[0], span[2]))


def _terms_near(text: str, spans: list[tuple[int, int, int]]) -> list[dict]:
    """The words near each entity: ``entity`` and ``term``, each pair once; and each entity with no term."""
    words, places = place_words([text], apart=NOT_IN_TERMS)
    values = place_words([text[start:end].replace(" ", "") for start, end, _ in spans])[0]
    edges = [(len(text[:start].encode()), len(text[:end].encode())) for start, end, _ in spans]
    free = np.ones(len(words.hashes), bool)
    for start, end in edges:
        free[np.searchsorted(places.ends, start, side="right") : np.searchsorted(places.starts, end)] = False
    hashes = words.hashes[free].view(np.int64).tolist()
    starts = places.starts[free]
    found = set()
    for i, (start, _) in enumerate(edges):
        entity = values.hashes[values.first[i]].view(np.int64).item()
        middle = np.searchsorted(starts, start)
        found.update((entity, term) for term in hashes[max(0, middle - NEAR_WORDS) : middle + NEAR_WORDS])
        found.add((entity, None))
    return [{"entity": entity, "term": term} for entity, term in found]


def _find_entities(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, spans, near`` for every document."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near_type = pa.list_(pa.struct([("entity", pa.int64()), ("term", pa.int64())]))
        span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32())]))
        for batch in batches:
            spans, near = [], []
            for text in batch.column(2).to_pylist():
                found = entities(text or "")
                spans.append([{"start": s, "end": e, "kind": k} for s, e, k in found])
                near.append(_terms_near(text, found) if found else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(spans, span_type), pa.array(near, near_type)], ["doc_id", "text_key", "spans", "near"]
            )

    return docs.mapInArrow(find, f"doc_id long, text_key long, spans {SPAN}, near array<struct<entity:bigint,term:bigint>>")


def _filter_of(terms: DataFrame) -> np.ndarray:
    """A bit for the leading bits of every term: ``FILTER_BITS`` bits, whatever the number of terms."""
    bit = F.shiftrightunsigned("term", 65 - FILTER_BITS.bit_length()).cast("int")
    bits = np.zeros(FILTER_BITS, bool)
    bits[terms.select(bit.alias("bit")).distinct().toArrow()["bit"].to_numpy()] = True
    return bits


def _hits(texts: list[str], bits: np.ndarray) -> tuple[Words, Places, np.ndarray, np.ndarray]:
    """The words that the filter may hold: the texts' words and places, which of them, and the text each is in."""
    words, places = place_words(texts, apart=NOT_IN_TERMS)
    hit = np.flatnonzero(bits[(words.hashes >> FILTER_SHIFT).astype(np.int64)])
    return words, places, hit, np.searchsorted(words.first, hit, side="right") - 1


def _count_terms(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``term, documents`` for the terms, and a few others the filter lets through. Each task adds up its own documents."""
    known = docs.sparkSession.sparkContext.broadcast(np.packbits(_filter_of(terms)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(known.value).astype(bool)
        seen, documents = np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in batches:
            for texts in slices(batch.column(0).to_pylist()):
                words, _, hit, row = _hits(texts, bits)
                once = np.unique(np.stack([row.astype(np.uint64), words.hashes[hit]]), axis=1)[1]
                seen, place = np.unique(np.concatenate([seen, once]), return_inverse=True)
                documents = np.bincount(place, weights=np.concatenate([documents, np.ones(len(once), np.int64)]), minlength=len(seen)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(seen.view(np.int64)), pa.array(documents)], ["term", "documents"])

    return docs.select("text").mapInArrow(count, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("with_term"))


def _find_terms(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``doc_id, text_key, term, start, end`` for every place of the terms, and of a few others the filter lets through."""
    known = docs.sparkSession.sparkContext.broadcast(np.packbits(_filter_of(terms)))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(known.value).astype(bool)
        for batch in batches:
            at = 0
            for texts in slices(batch.column(2).to_pylist()):
                words, places, hit, row = _hits(texts, bits)
                begins = np.cumsum((places.codes & 0xC0) != 0x80)
                start = begins[places.starts[hit]] - begins[places.begins[row]]
                end = start + begins[places.ends[hit] - 1] - begins[places.starts[hit]] + 1
                rows = pa.array(row + at)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(words.hashes[hit].view(np.int64)),
                     pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))],
                    ["doc_id", "text_key", "term", "start", "end"],
                )
                at += len(texts)

    return docs.mapInArrow(find, "doc_id long, text_key long, term long, start int, end int")


def revealing_terms(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``term, disclosure`` of every word that reveals an entity by at least ``GENERALISE``."""
    near = found.select("text_key", F.inline("near"))
    total = found.count()
    own = near.where("term is null").groupBy("entity").agg(F.count("*").alias("with_entity"))
    texts = near.where("term is not null").groupBy("entity", "term", "text_key").agg(F.count("*").alias("documents"))
    pairs = texts.groupBy("entity", "term").agg(F.sum("documents").alias("together"), F.count("*").alias("texts"))
    pairs = stored(pairs.where(F.col("texts") >= LEAST_TEXTS).join(own, "entity"), "terms-near-entities")
    counts = _count_terms(docs, pairs.select("term"))
    information = F.log2(F.lit(float(max(total, 1))) / F.col("with_entity"))
    mutual = F.log2(F.col("together") * float(max(total, 1)) / F.col("with_entity") / F.col("with_term"))
    told = pairs.join(counts, "term").where(information > 0).groupBy("term").agg(F.max(mutual / information).alias("disclosure"))
    return told.where(F.col("disclosure") >= GENERALISE)


def find_private_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, text_key, spans, terms`` per document: its personal data, and the words that reveal any.

    Spans are ``(start, end, kind)``, kinds numbered as in ``KINDS``; terms are
    ``(start, end, disclosure)``. Both are in order. NULL text is empty. Rows equal
    in id and text have equal spans.
    """
    plain = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    found = stored(_find_entities(plain), "entities")
    terms = stored(revealing_terms(plain, found), "revealing-terms")
    places = stored(_find_terms(plain, terms).distinct(), "revealing-places")
    spans = stored(
        places.join(terms, "term").groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set(F.struct("start", "end", "disclosure"))).alias("terms")),
        "revealing-spans",
    ).toDF("t_id", "t_key", "terms")
    joined = found.join(spans, F.col("doc_id").eqNullSafe(F.col("t_id")) & (F.col("text_key") == F.col("t_key")), "left")
    none = F.expr("cast(array() as array<struct<start:int,end:int,disclosure:double>>)")
    return joined.select("doc_id", "text_key", "spans", F.coalesce("terms", none).alias("terms"))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def sanitise(docs: DataFrame, private: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with personal data replaced by its kind, and revealing words by ``[term]`` or nothing.

    ``private`` is what ``find_private_spans`` returned for them. Of overlapping spans the first counts.
    """
    private = private.select(F.col("doc_id").alias("p_id"), F.col("text_key").alias("p_key"), "spans", "terms").distinct()
    label = lambda kind: F.concat(F.lit("["), F.get(F.array(*map(F.lit, KINDS)), kind), F.lit("]"))
    base = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), label(s["kind"]).alias("new")))
    told = F.transform("terms", lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), F.when(t["disclosure"] >= REMOVE, "").otherwise("[term]").alias("new")))
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), F.col(doc_id).cast("long").alias("id"), F.xxhash64(text).alias("key"))
    joined = rows.join(private, F.col("id").eqNullSafe(F.col("p_id")) & (F.col("key") == F.col("p_key")), "left")
    begin = F.struct(F.lit("").alias("text"), F.lit(0).alias("done"))
    old = F.col(f"row.`{text}`")

    def replace(state: Column, span: Column) -> Column:
        gap = F.substring(old, state["done"] + 1, span["start"] - state["done"])
        return F.when(span["start"] < state["done"], state).otherwise(
            F.struct(F.concat(state["text"], gap, span["new"]).alias("text"), span["end"].alias("done"))
        )

    new = F.aggregate(F.sort_array(F.concat(base, told)), begin, replace, lambda s: F.concat(s["text"], F.substring(old, s["done"] + 1, F.length(old))))
    return joined.select(*[F.when(F.size("spans") + F.size("terms") > 0, new).otherwise(old).alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns])
