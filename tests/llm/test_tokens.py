"""Token ids equal those of the tokenizers library, and decode to the text."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from lakeloader.llm.tokens import Encoder, encode_documents, pieces
from tests.llm.conftest import documents

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_equal_those_of_whole_texts(reference):
    with open(RANKS, "rb") as file:
        encoder = Encoder(file.read())
    parts = [" ", "  ", "\n", "\t", "\r\n", "'s", "'ll", "a", "Z", "é", "日本", "🎉", "<|endoftext|>", "<|", "1234", "...", "\x1c", "\x85", "　", "x" * 50, " " * 30, "́"]
    rng = random.Random(3)
    for _ in range(400):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(900)))
        ids = encoder.encode(text)
        assert "".join(pieces(text)) == text
        assert ids.tolist() == reference.encode(text, add_special_tokens=False).ids
        assert encoder.decode(ids) == reference.decode(ids.tolist(), skip_special_tokens=False) == text


def test_documents_round_trip(spark, odd_rows, reference):
    docs = documents(spark, odd_rows)
    found = encode_documents(docs, RANKS)
    assert set(found.columns) == set(docs.columns)
    rows = found.select("doc_id", "text", "input_ids", "decoded").collect()
    assert len(rows) == len(odd_rows)
    for row in rows:
        assert row["decoded"] == (row["text"] or "")
        assert row["input_ids"] == reference.encode(row["text"] or "", add_special_tokens=False).ids
    assert encode_documents(documents(spark, []), RANKS).count() == 0
