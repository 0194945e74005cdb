"""Byte-level BPE encoding that reuses the encoding of text shared between documents.

Texts are cut where a rolling hash of the last bytes has a given form, so equal
stretches are cut alike wherever they stand. Each stretch is encoded once per
task and reused from a bounded cache. A cut may fall inside a word, where two
encodings would not join, so the text around each cut is encoded again as one
piece. That piece grows on both sides to the nearest place where a word ends and
white space begins: no token spans such a place, and from there on both sides
agree with the encoding of the whole text.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloader.llm.frames import without

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
WINDOW = 16
MEAN_CHUNK = 1024
CACHE_CHARS = 16_000_000
SLICE_BYTES = 4_000_000

_rng = np.random.default_rng(11)
_BYTE_VALUES = _rng.integers(0, 2**32, 256, dtype=np.uint32)
_ENCODINGS: dict[bytes, Encoder] = {}


def cut_positions(text: bytes) -> list[int]:
    """Byte positions where the hash of the ``WINDOW`` bytes before them selects a cut."""
    if len(text) <= WINDOW:
        return []
    rolled = _BYTE_VALUES[np.frombuffer(text, np.uint8)]
    width = 1
    while width < WINDOW:  # from the hashes of stretches of this width to those of twice the width
        rolled = rolled[:-width] + (rolled[width:] << np.uint32(width))
        width *= 2
    return (np.flatnonzero(rolled * np.uint32(0x9E3779B1) < np.uint32(2**32 // MEAN_CHUNK)) + WINDOW).tolist()


def _joins_cleanly(text: str, at: int) -> bool:
    """Whether a word ends and white space begins at this position."""
    return text[at] in " \n" and not text[at - 1].isspace()


def pieces(text: str) -> list[str]:
    """The text in order, as stretches between cuts and the repaired joins around them."""
    raw = text.encode()
    cuts = cut_positions(raw)
    if not cuts:
        return [text]
    if len(raw) != len(text):
        begins = np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)
        cuts = begins[np.array(cuts) - 1].tolist()
    found, done = [], 0
    for cut in cuts:
        if cut <= done:
            continue
        start, end = cut, cut
        while start > done and not (start < len(text) and _joins_cleanly(text, start)):
            start -= 1
        while end < len(text) and not (end > start and _joins_cleanly(text, end)):
            end += 1
        found += [text[done:start], text[start:end]]
        done = end
    return [piece for piece in [*found, text[done:]] if piece]


class Encoder:
    """Encodes and decodes with one vocabulary, remembering the pieces it has seen."""

    def __init__(self, ranks: bytes):
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.bpe = tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens=SPECIAL_TOKENS)
        self.seen: dict[str, np.ndarray] = {}
        self.room = CACHE_CHARS

    def encode(self, text: str) -> np.ndarray:
        return np.concatenate([self._piece(piece) for piece in pieces(text)]) if text else np.empty(0, np.uint32)

    def _piece(self, piece: str) -> np.ndarray:
        ids = self.seen.get(piece)
        if ids is None:
            if self.room < len(piece):
                self.seen.clear()
                self.room = CACHE_CHARS
            ids = self.seen[piece] = self.bpe.encode_to_numpy(piece, allowed_special="all")
            self.room -= len(piece)
        return ids

    def decode(self, ids: np.ndarray) -> str:
        return self.bpe.decode_bytes(ids.tolist()).decode("utf-8", errors="replace")


def _encoder(ranks: bytes) -> Encoder:
    if ranks not in _ENCODINGS:
        _ENCODINGS[ranks] = Encoder(ranks)
    return _ENCODINGS[ranks]


def _slices(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, a few megabytes at a time."""
    some, size = [], 0
    for text in texts:
        some.append(text.as_py())
        size += len(some[-1])
        if size > SLICE_BYTES:
            yield some
            some, size = [], 0
    if some:
        yield some


def encode_documents(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """The documents with ``input_ids`` (array of int) and ``decoded`` (their text decoded again) added.

    ``ranks_path`` is a file of base64 tokens and ranks, one a line, that the
    driver can open; its content travels with the tasks. NULL text counts as
    empty and has no tokens. Input columns with these two names are replaced.
    """
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    rest = without(docs, ["input_ids", "decoded"])
    row = rest.select(F.struct(*[rest[f"`{c}`"] for c in rest.columns]).alias("row"), F.coalesce(rest[f"`{text}`"], F.lit("")).alias("body"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks.value)
        for batch in batches:
            at = 0
            for texts in _slices(batch.column(1)):
                ids = [encoder.encode(t) for t in texts]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                flat = np.concatenate(ids).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(texts)),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                        pa.array([encoder.decode(i) for i in ids], pa.string()),
                    ],
                    ["row", "input_ids", "decoded"],
                )
                at += len(texts)

    schema = f"row {row.schema['row'].dataType.simpleString()}, input_ids array<int>, decoded string"
    return row.mapInArrow(encode, schema).select("row.*", "input_ids", "decoded")
