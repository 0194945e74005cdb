"""Near-duplicate documents by word shingles, found with a multi-index Hamming join of MinHash signatures.

A signature has one b-bit symbol per hash function; two documents' distance is
the number of symbols that differ. Signatures are split into chunks. If at most
``2 * CHUNKS - 1`` symbols differ, some chunk has at most one error, by the
pigeonhole principle. So each document is indexed under every chunk with every
one of its symbols left out in turn, which enumerates the allowed errors, and
all pairs within that distance share an index key.

Documents that share a key are then compared on their full shingle sets. They
are gathered around the smallest member of each key, which brings a family of
copies together once or a few times and not once per key, and only links that
join two groups are looked for, so no family is expanded into pairs. Large
families are dealt out in blocks, and every pair of blocks is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloader.llm.bloom import build_filter
from lakeloader.llm.components import connected_components
from lakeloader.llm.frames import stored
from lakeloader.llm.words import hash_words, mix, shingles, slices

CHUNKS = 8
CHUNK_SYMBOLS = 5
# Documents compared at once in one task; larger families are split into blocks of this size.
BLOCK = 256
FILTER_BITS = 2**19

_FACTORS = np.random.default_rng(3).integers(0, 2**63, CHUNKS * CHUNK_SYMBOLS, dtype=np.uint64) | np.uint64(1)


def signatures(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of 16-bit symbols per non-empty set; set ``i`` is ``sets[first[i]:first[i + 1]]``."""
    lowest = [np.minimum.reduceat(sets * factor, first[:-1]) for factor in _FACTORS]
    return (mix(np.stack(lowest, axis=1)) >> np.uint64(48)).astype(np.uint64)


def index_keys(symbols: np.ndarray) -> np.ndarray:
    """Per signature, a key for every chunk and every symbol left out of it."""
    chunks = symbols.reshape(len(symbols), CHUNKS, CHUNK_SYMBOLS)
    keys = np.empty(chunks.shape, np.uint64)
    for out in range(CHUNK_SYMBOLS):
        packed = np.zeros(chunks.shape[:2], np.uint64)
        for symbol in range(CHUNK_SYMBOLS):
            if symbol != out:
                packed = (packed << np.uint64(16)) | chunks[:, :, symbol]
        keys[:, :, out] = packed
    return mix(keys.reshape(len(symbols), -1) + _FACTORS)


def sketch_documents(docs: DataFrame, doc_id: str, text: str, shingle_words: int) -> DataFrame:
    """Per document ``doc_id, text_key, n_shingles, node, keys``; equal shingle sets have equal nodes."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch.column(2).to_pylist()):
                found = shingles(hash_words(texts), shingle_words)
                sizes, nodes = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.uint64)
                for i, (start, end) in enumerate(zip(found.first[:-1], found.first[1:])):
                    distinct = np.unique(found.hashes[start:end])
                    sizes[i] = len(distinct)
                    nodes[i] = (distinct + mix(distinct) * np.uint64(3)).sum(dtype=np.uint64)
                full = sizes > 0
                starts = np.concatenate([found.first[:-1][full], found.first[-1:]])
                keys = index_keys(signatures(found.hashes, starts)) if full.any() else np.empty((0, len(_FACTORS)), np.uint64)
                ends = np.concatenate([[0], np.cumsum(full * len(_FACTORS))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(texts)),
                        batch.column(1).slice(at, len(texts)),
                        pa.array(sizes),
                        pa.array(mix(nodes).view(np.int64), mask=~full),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64))),
                    ],
                    ["doc_id", "text_key", "n_shingles", "node", "keys"],
                )
                at += len(texts)

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    return rows.mapInArrow(sketch, "doc_id long, text_key long, n_shingles long, node long, keys array<long>")


def linked(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set the position of its component: links join sets with ``100 * common >= percent * union``."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    values = np.unique(np.concatenate(sets), return_inverse=True)[1]
    begins = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    flat = np.concatenate([values[begins[i] : begins[i + 1]] for i in order])
    component = list(range(len(sets)))
    present = np.zeros(len(values) + 1, np.int64)
    while len(order):
        root, queue = order[-1], [(flat[len(flat) - sizes[-1] :], sizes[-1])]
        order, flat, sizes = order[:-1], flat[: len(flat) - sizes[-1]], sizes[:-1]
        while queue and len(order):
            own, size = queue.pop()
            low = np.searchsorted(sizes * 100, size * percent)
            high = np.searchsorted(sizes * percent, size * 100, side="right")
            if low >= high:
                continue
            starts = np.concatenate([[0], np.cumsum(sizes)])
            present[own] = 1
            common = np.add.reduceat(present[flat[starts[low] : starts[high]]], starts[low:high] - starts[low])
            present[own] = 0
            near = np.zeros(len(order), bool)
            near[low:high] = 100 * common >= percent * (size + sizes[low:high] - common)
            if near.any():
                for i in np.flatnonzero(near):
                    component[order[i]] = root
                    queue.append((flat[starts[i] : starts[i + 1]], sizes[i]))
                flat = flat[np.repeat(~near, sizes)]
                order, sizes = order[~near], sizes[~near]
    return component


def _links(gathered: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links that connect the documents of each unit (``bin, unit, node, text``) which are near each other."""

    def compare(table: pa.Table) -> pa.Table:
        unit, node = table["unit"].to_numpy(), table["node"].to_numpy()
        texts = table["text"]
        order = np.lexsort((node, unit))
        new = np.concatenate([[True], (unit[order][1:] != unit[order][:-1]) | (node[order][1:] != node[order][:-1])])
        order = order[new]
        ends = np.flatnonzero(np.concatenate([unit[order][1:] != unit[order][:-1], [True]])) + 1
        a, b, start = [], [], 0
        for end in ends:
            rows = order[start:end]
            start = end
            if len(rows) < 2:
                continue
            sets = []
            for some in slices(texts[int(i)].as_py() for i in rows):
                found = shingles(hash_words(some), shingle_words)
                sets += [np.unique(found.hashes[s:e]) for s, e in zip(found.first[:-1], found.first[1:])]
            for i, root in enumerate(linked(sets, percent)):
                if root != i:
                    a.append(node[rows[i]])
                    b.append(node[rows[root]])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return gathered.groupBy("bin").applyInArrow(compare, "a long, b long")


def _gather(docs: DataFrame, text: str, doc_id: str, sketches: DataFrame, classes: DataFrame) -> DataFrame:
    """One text per distinct shingle set that shares an index key with another, dealt into units to compare."""
    indexed = sketches.select("node", F.explode("keys").alias("key"))
    hubs = stored(
        indexed.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last").select("key", "hub"), "near-hubs"
    )
    groups = stored(indexed.join(hubs, "key").select("hub", "node").distinct(), "near-groups")
    large = stored(
        groups.groupBy("hub").count().where(F.col("count") > BLOCK).select("hub", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")), "near-large"
    )
    wanted = stored(groups.select("node").distinct().join(classes, "node").select("node", "first.*"), "near-wanted")
    maybe = build_filter(wanted, "text_key", FILTER_BITS)
    texts = (
        docs.select(F.col(doc_id).cast("long").alias("id"), F.xxhash64(text).alias("key"), F.col(text).alias("text"))
        .where(maybe.contains(F.col("key")))
        .join(wanted, (F.col("key") == F.col("text_key")) & F.col("id").eqNullSafe(F.col("doc_id")))
        .select("node", "text")
    )
    bins = max(1, groups.count() // BLOCK)
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.xxhash64("hub", F.least(own, other), F.greatest(own, other)))
    units = (
        groups.join(large, "hub", "left")
        .withColumn("unit", F.explode(F.when(F.col("blocks").isNull(), F.array(F.xxhash64("hub"))).otherwise(pairs)))
        .select("node", "unit", F.when(F.col("blocks").isNull(), F.pmod("unit", F.lit(bins))).otherwise(F.col("unit")).alias("bin"))
    )
    return units.join(texts, "node").select("bin", "unit", "node", "text")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Per document ``doc_id, text_key, n_shingles, component_id, kept, first_text``.

    Documents are linked when their sets of ``shingle_words``-word shingles have
    a Jaccard similarity of at least ``percent`` per cent. ``component_id`` is the
    smallest id reachable over links, and ``kept`` marks the document that has
    it. A text without words is linked with nothing, and its component is itself.
    Documents whose id is NULL take part; a component of them alone has a NULL id
    and keeps them. ``text_key`` is the text's ``xxhash64``; ``first_text`` tells
    apart rows that share the kept id but not its text. Sets are told apart by
    64-bit hashes. A pair of similarity exactly 0.8 is missed with a probability
    of about 2 in 100,000 and closer pairs less often.
    """
    sketches = stored(sketch_documents(docs, doc_id, text, shingle_words), "near-sketches")
    known_first = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "text_key")
    classes = stored(sketches.where("node is not null").groupBy("node").agg(F.min(known_first).alias("first")), "near-classes")
    links = stored(_links(_gather(docs, text, doc_id, sketches, classes), shingle_words, percent), "near-links")
    components = stored(connected_components(links).join(classes, "node"), "near-components")
    firsts = stored(components.groupBy("component").agg(F.min("first").alias("lowest")), "near-firsts")
    lowest = stored(components.join(firsts, "component").select("node", "lowest"), "near-lowest")
    known = stored(classes.join(lowest, "node", "left").select("node", F.coalesce("lowest", "first").alias("lowest")), "near-known")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("lowest.doc_id"))
    return sketches.select("doc_id", "text_key", "n_shingles", "node").join(known, "node", "left").select(
        "doc_id",
        "text_key",
        "n_shingles",
        component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
        (F.col("node").isNull() | (F.col("text_key") == F.col("lowest.text_key"))).alias("first_text"),
    )


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id. Of rows equal in id and text one stays."""
    found = near_duplicates(docs, doc_id, text, shingle_words, percent).groupBy("doc_id", "text_key")
    found = found.agg(F.bool_and(F.col("kept") & F.col("first_text")).alias("stays"), F.count("*").alias("rows"))
    changed = stored(found.where("not stays or rows > 1"), "near-changed").toDF("c_id", "c_key", "stays", "rows")
    repeated = changed.where("stays")
    maybe = build_filter(repeated, "c_key", FILTER_BITS)
    same = lambda other: F.col(doc_id).cast("long").eqNullSafe(other["c_id"]) & F.xxhash64(text).eqNullSafe(other["c_key"])
    once = docs.where(maybe.contains(F.xxhash64(text))).join(repeated, same(repeated), "left_semi").dropDuplicates([doc_id, text])
    return docs.join(changed, same(changed), "left_anti").union(once)
