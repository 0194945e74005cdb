"""Documents with the oddities every operator must bear."""

from __future__ import annotations

import pytest

# Column names that the operators add or use inside.
CLASHES = ["kept", "n_words", "component_id", "text_key", "row", "key", "host", "input_ids", "decoded", "n_removed", "spans", "terms", "c_id", "line", "class_id"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHES)


def documents(spark, rows):
    """Documents from (doc_id, text) or (doc_id, text, source), with values in every clashing column."""
    full = [(row[0], row[1], "en", row[2] if len(row) > 2 else "site", len(row[1] or ""), *["x"] * len(CLASHES)) for row in rows]
    return spark.createDataFrame(full, SCHEMA)


@pytest.fixture(scope="session")
def odd_rows():
    """NULL ids and texts, empty and blank texts, a very long one, repeated rows, and one id with two texts."""
    long = " ".join(f"w{i % 9973}x{i}" for i in range(60_000))
    plain = "One plain sentence stands here with its words. Another one follows it at once. A third ends the text."
    return [
        (None, None, None), (1, None), (2, ""), (3, " \n\t \n"), (4, long), (5, plain), (5, plain), (5, plain + " More."), (6, plain),
        (None, plain), (None, plain), (7, "a"), (8, "a"), (9, "é 日本 🎉 ß"), (10, "\n".join(["same line of this text here"] * 50)),
    ]
