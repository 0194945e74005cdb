"""Removing sentences that repeat text of an earlier document.

Every run of consecutive sentences is hashed and compared over all documents.
Sentences covered by a run that stands somewhere earlier too are removed; the
first occurrence, by document id and position, stays.

Sentences of more than ``PIECE_WORDS`` words are cut into pieces, at places that only the
words nearby decide. Equal passages are therefore cut alike wherever they
stand, also within a sentence or in text without punctuation. A run ends after
``RUN`` whole sentences or once it holds ``RUN_WORDS`` words, so every passage of over 50
words holds a full run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloader.llm.frames import stored, without
from lakeloader.llm.words import Places, join_words, mix, place_words, slices

RUN = 3
# In an equal passage, the first and last cut lie at most PIECE_WORDS words from its edges, and a run has fewer than
# RUN_WORDS + PIECE_WORDS words. Together these must stay below the shortest passage to find: 3 * 12 + 16 = 52 words less one.
PIECE_WORDS = 12
RUN_WORDS = 16
# Size of the filter that keeps most runs that occur once out of the shuffle; a full filter only costs time.
FILTER_BITS = 2**25


class Pieces(NamedTuple):
    """Sentences and pieces of long ones of several texts in a row; text ``i`` has ``first[i]`` up to ``first[i + 1]``.

    Piece ``j`` begins with word ``starts[j]``. The run that begins there ends before
    piece ``ends[j]`` and has the hash ``runs[j]``; ``ends[j]`` is 0 where the text ends too soon for a run.
    """

    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    runs: np.ndarray
    places: Places


def _cuts(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Where a piece begins: at each sentence, and at the least pair of words of every ``PIECE_WORDS`` places without one."""
    order = mix(hashes + np.roll(hashes, 1) * np.uint64(3)) | np.uint64(1)
    order[begins] = 0
    cut = begins.copy()
    if len(order) >= PIECE_WORDS:
        least = np.lib.stride_tricks.sliding_window_view(order, PIECE_WORDS).argmin(axis=1)
        cut[np.arange(len(least)) + least] = True
    return np.flatnonzero(cut)


def find_pieces(texts: list[str]) -> Pieces:
    """The pieces and runs of each text.

    A sentence ends after a word that ends in ``.``, ``!`` or ``?``, and at the end of a line.
    """
    words, places = place_words(texts)
    total = len(words.hashes)
    if not total:
        none = np.empty(0, np.int64)
        return Pieces(words.first, none, none, np.empty(0, np.uint64), places)
    lines = np.concatenate([[0], np.cumsum(places.codes == 10)])
    after = np.isin(places.codes[places.ends - 1], [46, 33, 63])
    after[:-1] |= lines[places.starts[1:]] > lines[places.ends[:-1]]
    begins = np.concatenate([[True], after[:-1]])
    begins[words.first[:-1][np.diff(words.first) > 0]] = True
    starts = _cuts(words.hashes, begins)
    first = np.searchsorted(starts, words.first)
    edges = np.concatenate([starts, [total]])
    ends = np.searchsorted(edges, starts + RUN_WORDS)
    opened = np.flatnonzero(begins[starts])
    closed = np.concatenate([opened, [len(starts)], np.full(RUN, len(edges))])[RUN : RUN + len(opened)]
    ends[opened] = np.minimum(ends[opened], closed)
    ends[ends > np.repeat(first[1:], np.diff(first))] = 0
    return Pieces(first, starts, ends, join_words(words, starts, edges[np.maximum(ends, np.arange(len(starts)))]), places)


def _runs(docs: DataFrame, filter_words: list[int] | None = None) -> DataFrame:
    """``doc_id, text_key, position, run`` for every full run of sentences, or for those that the filter may hold."""
    known = docs.sparkSession.sparkContext.broadcast(np.array(filter_words, np.int64)) if filter_words is not None else None
    shift = np.uint64(65 - FILTER_BITS.bit_length())

    def hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch.column(2).to_pylist()):
                found = find_pieces(texts)
                counts = np.diff(found.first)
                row = np.repeat(np.arange(len(texts)), counts)
                position = np.arange(len(found.runs)) - np.repeat(found.first[:-1], counts)
                keep = found.ends > 0
                if known is not None:
                    bit = found.runs >> shift
                    keep &= (known.value[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)).astype(np.int64)) & 1 == 1
                rows = pa.array(row[keep] + at)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(position[keep].astype(np.int32)), pa.array(found.runs[keep].view(np.int64))],
                    ["doc_id", "text_key", "position", "run"],
                )
                at += len(texts)

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(hash_runs, "doc_id long, text_key long, position int, run long")


def _repeated_filter(docs: DataFrame) -> list[int]:
    """A bit for the leading bits of every run that occurs more than once: ``FILTER_BITS`` bits, whatever the input."""
    bit = F.shiftrightunsigned("run", 65 - FILTER_BITS.bit_length())
    repeated = _runs(docs).groupBy("run").count().where("count > 1").select(bit.alias("bit"))
    words = (
        repeated.groupBy(F.shiftright("bit", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("value")).toArrow()
    )
    filled = np.zeros(FILTER_BITS // 64, np.int64)
    filled[words["word"].to_numpy()] = words["value"].to_numpy()
    return filled


def remove_repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents, their text without repeated sentences, with ``n_sentences`` and ``n_removed`` added or replaced.

    A later copy of a whole document loses all its runs. Documents are ordered by
    id, NULL first, then by a hash of their text; rows equal in both count as one
    document and keep the same sentences. A text of fewer than ``RUN``
    sentences and ``RUN_WORDS`` words is never changed. ``n_sentences`` counts every piece
    of a long sentence. NULL text stays NULL and has no sentences.
    """
    plain = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    runs = stored(_runs(plain, _repeated_filter(plain)), "repeated-runs")
    place = F.struct("doc_id", "text_key", "position")
    firsts = stored(
        runs.groupBy("run").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").select("run", "first"), "first-runs"
    )
    covered = stored(
        runs.join(firsts, "run").where(place != F.col("first")).groupBy("doc_id", "text_key").agg(F.collect_set("position").alias("positions")),
        "covered-runs",
    ).toDF("c_id", "c_key", "positions")
    rest = without(docs, ["n_sentences", "n_removed"])
    others = [rest[f"`{c}`"] for c in rest.columns if c != text]
    rows = rest.select(F.struct(*others).alias("row"), F.col(doc_id).cast("long").alias("id"), F.xxhash64(text).alias("key"), F.col(text).alias("text"))
    rows = rows.join(covered, F.col("id").eqNullSafe(F.col("c_id")) & (F.col("key") == F.col("c_key")), "left").select("row", "text", "positions")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch.column(1).to_pylist()):
                found = find_pieces(texts)
                kept, counts = [], []
                for i, positions in enumerate(batch.column(2).slice(at, len(texts)).to_pylist()):
                    low, high = found.first[i : i + 2]
                    kept.append(texts[i])
                    counts.append(0)
                    if positions:
                        gone = np.zeros(high - low, bool)
                        for position in positions:
                            gone[position : found.ends[low + position] - low] = True
                        raw, begin = texts[i].encode(), found.places.begins[i]
                        edges = np.concatenate([found.places.starts[found.starts[low:high]] - begin, [len(raw)]])
                        edges[0] = 0
                        kept[-1] = b"".join(raw[a:b] for a, b, out in zip(edges[:-1], edges[1:], gone) if not out).decode()
                        counts[-1] = int(gone.sum())
                missing = batch.column(1).slice(at, len(texts)).is_null().to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(kept, pa.string(), mask=missing), pa.array(np.diff(found.first)), pa.array(counts, pa.int64())],
                    ["row", "cut_text", "n_sentences", "n_removed"],
                )
                at += len(texts)

    schema = f"row {rows.schema['row'].dataType.simpleString()}, cut_text string, n_sentences long, n_removed long"
    order = [F.col("cut_text").alias(c) if c == text else F.col(f"row.`{c}`") for c in rest.columns]
    return rows.mapInArrow(cut, schema).select(*order, "n_sentences", "n_removed")
