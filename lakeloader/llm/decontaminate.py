"""Finding documents that contain benchmark passages, also when a passage was reworded in part.

Candidates come from latent semantic retrieval. Words are hashed to features, and
the passages of all documents and of the benchmark are weighted by TF-IDF; a
randomised range finder over them gives a basis of their leading singular
subspace. A benchmark item and a passage are compared by the cosine of their
projections. (Turning the basis into single singular vectors would change no
cosine, so that step is left out.)
Candidates are confirmed by the longest common subsequence of words with the
whole item, and with its answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloader.llm.frames import stored
from lakeloader.llm.words import hash_words, slices

FEATURES = 2**16
RANK = 64
# Passages are two neighbouring blocks of words, so every run of BLOCK words lies in one.
BLOCK = 16
LEAST_COSINE = 0.65
# A passage must also reach this share of the item's own length along the item's direction.
LEAST_REACH = 0.6
# Words in more than this share of the blocks say little about a passage and have no weight,
# unless they are among the rarest words of one of an item's blocks.
MOST_FREQUENT = 0.005
RAREST_WORDS = 6
# Share of an item's words, and of its answer's, that must occur in order.
LEAST_COMMON = 0.6
LEAST_ANSWER = 0.5
# Without an answer of its own, the last quarter of an item counts as its answer.
ANSWER_PART = 4
ITEMS_PER_PASS = 2_000
# Words compared with all items at once, which bounds a task's memory.
SLICE_WORDS = 60_000

DOC = "struct<doc_id:bigint,text_key:bigint>"


class Items(NamedTuple):
    """Benchmark items as features: ids, words, how many of the last words are the answer, and the features that occur."""

    ids: list[int]
    words: list[np.ndarray]
    answers: list[int]
    used: np.ndarray


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A feature from 1 to ``FEATURES - 1`` for every word, and where each text begins."""
    words = hash_words(texts)
    return np.maximum(words.hashes >> np.uint64(48), 1).astype(np.uint16), words.first


def blocks(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words as rows of ``BLOCK``, each text followed by an empty row; and each text's first row."""
    counts = np.diff(first)
    rows = np.concatenate([[0], np.cumsum(-(-counts // BLOCK) + 1)])
    filled = np.zeros(rows[-1] * BLOCK, np.uint16)
    filled[np.arange(len(words)) + np.repeat(rows[:-1] * BLOCK - first[:-1], counts)] = words
    return filled.reshape(-1, BLOCK), rows


def weighted_sums(rows: np.ndarray, table: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each block the sum of its weighted words' rows in ``table``; and those words, each with its block."""
    block, place = np.nonzero(weights[rows])
    word = rows[block, place]
    sums = np.zeros((len(rows), table.shape[1]), np.float32)
    if len(word):
        starts = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
        sums[block[starts]] = np.add.reduceat(table[word], starts, axis=0)
    return sums, word, block


def common_subsequence(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit per word of the item."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    open_places = full
    for word in text.tolist():
        if hit := open_places & places.get(word, 0):
            open_places = ((open_places + hit) | (open_places - hit)) & full
    return len(item) - open_places.bit_count()


def _encode(docs: DataFrame, doc_id: str, text: str, used: np.ndarray) -> DataFrame:
    """``doc, words`` (``doc`` holds ``doc_id, text_key``): two bytes per word, 0 for words that no benchmark item has."""
    known = docs.sparkSession.sparkContext.broadcast(used)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch.column(1).to_pylist()):
                words, first = features(texts)
                words = np.where(known.value[words], words, 0).astype(np.uint16)
                packed = [words[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), pa.array(packed, pa.binary())], ["doc", "words"])
                at += len(texts)

    doc = F.struct(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key")).alias("doc")
    return docs.select(doc, F.col(text).alias("text")).mapInArrow(encode, f"doc {DOC}, words binary")


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Documents, their words in a row and where each begins, about ``SLICE_WORDS`` words at a time."""
    for batch in batches:
        packed = batch.column(1).to_pylist()
        ends = np.cumsum([len(p) // 2 for p in packed])
        part = ends // SLICE_WORDS
        edges = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(packed)]
        for start, end in zip(edges[:-1], edges[1:]):
            some = packed[start:end]
            yield batch.column(0).slice(start, end - start), np.frombuffer(b"".join(some), np.uint16), np.cumsum([0, *(len(p) // 2 for p in some)])


def item_blocks(words: np.ndarray) -> list[np.ndarray]:
    """Stretches of ``BLOCK`` words that cover the item, each half in the one before."""
    last = max(0, len(words) - BLOCK)
    return [words[start : start + BLOCK] for start in [*range(0, last, BLOCK // 2), last]]


def feature_weights(encoded: DataFrame, items: Items) -> np.ndarray:
    """Inverse passage frequency over all blocks of the features that tell the items apart; 0 for all others."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(FEATURES, np.int64)
        for _, words, first in _unpacked(batches):
            rows = np.sort(blocks(words, first)[0], axis=1)
            fresh = np.concatenate([np.ones((len(rows), 1), bool), rows[:, 1:] != rows[:, :-1]], axis=1)
            found += np.bincount(rows[fresh], minlength=FEATURES)
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(found[seen])], ["feature", "passages"])

    counts = encoded.mapInArrow(count, "feature int, passages long").groupBy("feature").agg(F.sum("passages").alias("passages")).toArrow()
    passages = np.zeros(FEATURES, np.int64)
    passages[counts["feature"].to_numpy()] = counts["passages"].to_numpy()
    total = encoded.agg(F.sum(F.ceil(F.length("words") / (2 * BLOCK)))).first()[0] or 0
    telling = passages <= MOST_FREQUENT * total
    for words in items.words:
        for block in map(np.unique, item_blocks(words)):
            telling[block[np.argsort(passages[block], kind="stable")[:RAREST_WORDS]]] = True
    weights = np.where(telling & items.used, np.log1p(total / np.maximum(passages, 1)), 0).astype(np.float32)
    weights[0] = 0
    return weights


def latent_basis(encoded: DataFrame, items: Items, weights: np.ndarray, rank: int = RANK) -> np.ndarray:
    """An orthonormal basis (features by ``rank``) of the leading right singular subspace of all weighted passages.

    For the passage matrix A and a random matrix R it is the range of A'AR. Tasks
    add up their part of that product, and one row per feature reaches the driver.
    The benchmark's passages weigh as much as all documents, so items that no
    document holds are represented too.
    """
    start = np.random.default_rng(5).standard_normal((FEATURES, rank)).astype(np.float32) * weights[:, None]
    given = encoded.sparkSession.sparkContext.broadcast((weights, start))
    columns = [f"c{i}" for i in range(rank)]

    def add(total: np.ndarray, words: np.ndarray, first: np.ndarray) -> None:
        weight, random = given.value
        sums, word, block = weighted_sums(blocks(words, first)[0], random, weight)
        for i in range(rank):
            total[i] += np.bincount(word, weights=sums[block, i], minlength=FEATURES)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((rank, FEATURES))
        for _, words, first in _unpacked(batches):
            add(total, words, first)
        seen = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), *[pa.array(row[seen]) for row in total]], ["feature", *columns])

    parts = encoded.mapInArrow(multiply, "feature int, " + ", ".join(f"{c} double" for c in columns))
    product = parts.groupBy("feature").agg(*[F.sum(c).alias(c) for c in columns]).toArrow()
    corpus, own = np.zeros((rank, FEATURES)), np.zeros((rank, FEATURES))
    corpus[:, product["feature"].to_numpy()] = np.stack([product[c].to_numpy() for c in columns])
    if items.words:
        add(own, np.concatenate(items.words), np.cumsum([0, *map(len, items.words)]))
    both = sum(part / max(np.linalg.norm(part * weights), 1e-9) for part in (corpus, own)) * weights
    seen = np.flatnonzero(both.any(axis=0))
    basis = np.zeros((FEATURES, rank), np.float32)
    found = np.linalg.qr(both[:, seen].T)[0]
    basis[seen, : found.shape[1]] = found
    return basis


def _queries(items: Items, projection: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors of every item's blocks, their lengths before that, and the item each belongs to."""
    vectors, owner = [], []
    for i, words in enumerate(items.words):
        for block in item_blocks(words):
            vectors.append(projection[block].sum(axis=0))
            owner.append(i)
    vectors = np.array(vectors, np.float32).reshape(-1, projection.shape[1])
    lengths = np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)
    return vectors / lengths[:, None], lengths, np.array(owner, np.int64)


def _search(encoded: DataFrame, items: Items, weights: np.ndarray, projection: np.ndarray) -> DataFrame:
    given = encoded.sparkSession.sparkContext.broadcast((items, weights, projection, *_queries(items, projection)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights, projection, queries, lengths, owner = given.value
        for ids, words, first in _unpacked(batches):
            rows, begins = blocks(words, first)
            sums = weighted_sums(rows, projection, weights)[0]
            sums[:-1] += sums[1:]
            along = sums @ queries.T
            passage, query = np.nonzero(along >= np.maximum(LEAST_COSINE * np.linalg.norm(sums, axis=1)[:, None], LEAST_REACH * lengths))
            best: dict[tuple[int, int], float] = {}
            document = np.searchsorted(begins, passage, side="right") - 1
            for doc, row, item in zip(document.tolist(), passage.tolist(), owner[query].tolist()):
                wanted = items.words[item]
                middle = first[doc] + (row - begins[doc]) * BLOCK
                near = words[max(first[doc], middle - len(wanted)) : min(first[doc + 1], middle + 2 * BLOCK + len(wanted))]
                if np.isin(wanted, near).mean() < LEAST_COMMON:
                    continue
                common = common_subsequence(wanted, near) / len(wanted)
                answer = items.answers[item]
                if common >= LEAST_COMMON and common_subsequence(wanted[-answer:], near) >= LEAST_ANSWER * answer:
                    best[doc, item] = max(common, best.get((doc, item), 0.0))
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array([d for d, _ in best], pa.int64())), pa.array([items.ids[i] for _, i in best], pa.int64()), pa.array(best.values(), pa.float64())],
                ["doc", "item_id", "common"],
            )

    return encoded.mapInArrow(search, f"doc {DOC}, item_id long, common double").select("doc.*", "item_id", "common")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", answer: str | None = None
) -> DataFrame:
    """``doc_id, text_key, item_id, common`` for every document that holds a benchmark item.

    ``common`` is the share of the item's words found in order in one stretch of the document.
    ``answer`` may name a column of the benchmark with the answer that ends the
    item; else its last quarter is taken. The benchmark is the query set: it is
    read by the driver and sent to the tasks, ``ITEMS_PER_PASS`` items at a time.
    Items and documents without words match nothing. Rows that repeat a document
    are each reported.
    """
    columns = [F.col(item_id).cast("long").alias("id"), F.col(item_text).alias("text"), (F.col(answer) if answer else F.lit(None)).cast("string").alias("answer")]
    items = read_items(benchmark.select(*columns).collect())
    encoded = stored(_encode(docs, doc_id, text, items.used), "passages")
    weights = feature_weights(encoded, items)
    projection = latent_basis(encoded, items, weights) * weights[:, None]
    passes = [slice(at, at + ITEMS_PER_PASS) for at in range(0, max(1, len(items.ids)), ITEMS_PER_PASS)]
    found = [_search(encoded, Items(items.ids[p], items.words[p], items.answers[p], items.used), weights, projection) for p in passes]
    return reduce(DataFrame.union, found)


def read_items(rows: list) -> Items:
    """The items that have words."""
    words, first = features([f"{row['text'] or ''}" for row in rows])
    kept = [i for i in range(len(rows)) if first[i + 1] > first[i]]
    used = np.zeros(FEATURES, bool)
    used[words] = True
    own = [words[first[i] : first[i + 1]] for i in kept]
    given = [len((rows[i]["answer"] or "").split()) for i in kept]
    return Items([rows[i]["id"] for i in kept], own, [min(len(w), g or max(1, len(w) // ANSWER_PART)) for w, g in zip(own, given)], used)
