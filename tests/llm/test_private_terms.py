"""Personal data is found as by plain patterns; words that give an entity away are found and masked. All data is made up."""

from __future__ import annotations

import random
import re

from lakeloader.llm.private_terms import KINDS, emails, entities, find_private_spans, passes_luhn, sanitise
from tests.llm.conftest import documents

PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def plainly(text):
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            fits = [True, all(int(p) <= 255 for p in match[0].split(".") if kind == 1), 14 <= len(digits) <= 19 and passes_luhn(digits or "1"), 10 <= len(digits) <= 15]
            if fits[kind]:
                found.append((match.start(), match.end(), kind))
    return sorted(found, key=lambda span: (span[0], span[2]))


def test_entities_equal_those_of_plain_patterns():
    rng = random.Random(4)
    parts = ["a.b", "@", "mail", ".com", "-", "+", "1", "4111 1111 1111 1111", "10.0.0.255", "256.", "0", ".", " ", "(", ")", "é", "+1 (555) 010-9999", "_%"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        assert entities(text) == plainly(text), text


def test_words_seen_only_with_an_entity_are_masked(spark, odd_rows):
    rng = random.Random(5)
    common = [f"{a}{b}ly" for a in "abcdefgh" for b in "aeiou"]
    words = lambda n: " ".join(rng.choice(common) for _ in range(n))
    rows = [(100 + i, f"{words(9)} zanzibarist {words(1)} jo.doe@example.org {words(9)}") for i in range(8)]
    rows += [(200 + i, words(30)) for i in range(150)] + [(500, f"The zanzibarist {words(3)} again.")]
    docs = documents(spark, odd_rows + rows)
    private = find_private_spans(docs)
    found = {r["doc_id"]: r for r in private.where("doc_id >= 100").collect()}
    text = dict((r[0], r[1]) for r in rows)
    told = {text[i][t["start"] : t["end"]] for i, r in found.items() for t in r["terms"]}
    assert told == {"zanzibarist"} and len(found[500]["terms"]) == 1 and not found[200]["terms"]
    assert {KINDS[s["kind"]] for r in found.values() for s in r["spans"]} == {"email"}
    clean = sanitise(docs, private)
    assert clean.columns == docs.columns and clean.count() == len(odd_rows + rows)
    masked = {r["doc_id"]: r["text"] for r in clean.where("doc_id >= 100").select("doc_id", "text").collect()}
    assert "[email]" in masked[100] and "zanzibarist" not in masked[100] + masked[500] and masked[200] == text[200]


def test_a_name_inside_a_signature_is_found_and_copies_of_a_text_count_once(spark):
    rng = random.Random(6)
    common = [f"{a}{b}ly" for a in "abcdefgh" for b in "aeiou"]
    words = lambda n: " ".join(rng.choice(common) for _ in range(n))
    rows = [(100 + i, f"{words(20)} firmly zanzibarist boldly jo.doe@example.org {words(20)}") for i in range(8)]
    rows += [(300 + i, "badly quixotrian early ann.roe@example.org") for i in range(8)] + [(500 + i, f"{words(30)} firmly boldly") for i in range(150)]
    text = dict(rows)
    found = find_private_spans(documents(spark, rows)).collect()
    assert {text[r["doc_id"]][t["start"] : t["end"]] for r in found for t in r["terms"]} == {"zanzibarist"}


def test_an_empty_table(spark):
    assert find_private_spans(documents(spark, [])).count() == 0


def test_addresses_equal_those_of_the_plain_pattern():
    rng = random.Random(12)
    pattern = re.compile(PATTERNS[0])
    for _ in range(5000):
        text = "".join(rng.choice("ab.@@- é") for _ in range(rng.randrange(40)))
        assert list(emails(text)) == [match.span() for match in pattern.finditer(text)]


def test_a_text_of_a_million_signs_is_searched_once():
    assert list(emails("@" * 1_000_000 + "a@b.c")) == [(1_000_000, 1_000_005)]
