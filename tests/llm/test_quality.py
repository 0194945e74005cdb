"""Document measures equal a plain count; boilerplate lines deplete a document."""

from __future__ import annotations

import random
import re
from collections import Counter

from lakeloader.llm.quality import MEASURES, judge_documents, keep_good_documents
from tests.llm.conftest import documents


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures_equal_a_plain_count(spark, odd_rows):
    rng = random.Random(2)
    made_up = ["".join(rng.choice(["a ", "b ", "c", " ", "\n", "# ", "é\t", "\x0b", "|"]) for _ in range(rng.randrange(120))) for _ in range(150)]
    rows = odd_rows + [(100 + i, t) for i, t in enumerate(made_up)]
    found = judge_documents(documents(spark, rows)).select("doc_id", *MEASURES, "base_failed").collect()
    want = [(row[0], *(m := measures(row[1])), m[0] < 10 or 100 * m[4] > 20 * m[0]) for row in rows]
    assert sorted(map(tuple, found), key=repr) == sorted(want, key=repr)


def test_a_document_of_boilerplate_lines_is_rejected(spark):
    footer = "Subscribe to our weekly letter number 7 and never miss a thing"
    menu = "Home About Contact Imprint Privacy Terms Jobs Press Help Search"
    name = lambda i: "".join(chr(97 + int(digit)) for digit in str(i))
    rows = [(i, f"Text {name(i)} tells of matter {name(i * 7)} in its own words, and quite a few of them.\n{footer}\n{menu}", "a") for i in range(40)]
    rows += [(100, f"{footer}\n{menu}", "a"), (101, f"{footer}\n{menu}", "b"), *[(200 + i, rows[0][1], "c") for i in range(60)]]
    docs = documents(spark, rows)
    kept = {r["doc_id"]: r["kept"] for r in judge_documents(docs).collect()}
    assert sorted(r["doc_id"] for r in keep_good_documents(docs).collect()) == sorted(i for i in kept if kept[i])
    assert not kept.pop(100)
    assert all(kept.values())


def test_boilerplate_lines_are_cut_out_of_the_texts(spark):
    head, foot = "Home About Contact Imprint Privacy", "Subscribe to our weekly letter"
    name = lambda i: "abcdefghij"[i % 10] * (i // 10 + 1)
    own = lambda i: f"Text {name(i)} tells of its matter in its own words, and of more.\n\n  So ends {name(i)}."
    docs = documents(spark, [(i, f"{head}\n{own(i)}\n  {foot} ", "a") for i in range(40)] + [(100, f"{head}\n{own(1)}", "b"), (101, None, "a")])
    want = {**{i: own(i) for i in range(40)}, 100: f"{head}\n{own(1)}"}
    assert {r["doc_id"]: r["text"] for r in keep_good_documents(docs).select("doc_id", "text").collect()} == want
    judged = {r["doc_id"]: r for r in judge_documents(docs).select("doc_id", "text", "boilerplate_chars").collect()}
    assert {i: r["text"] for i, r in judged.items()} == {**want, 101: None}
    assert judged[0]["boilerplate_chars"] == len(head + foot) and judged[100]["boilerplate_chars"] == 0


def test_a_long_notice_is_boilerplate_too(spark):
    notice = (
        "We and our partners store and read small files on this device to make pages work, to count visits, and to choose what is shown next; "
        "by going on you agree with it, which can be taken back at any time under the link named settings that stands below every article."
    )
    name = lambda i: "abcdefghij"[i % 10] * (i // 10 + 1)
    docs = documents(spark, [(i, f"{notice}\nMatter of {name(i)}.", "a") for i in range(40)] + [(100, f"{notice}\nAnd what {' '.join(map(name, range(30)))} have to say of it.", "a")])
    judged = {r["doc_id"]: r for r in judge_documents(docs).select("doc_id", "text", "kept", "base_failed").collect()}
    assert judged[0]["text"] == "Matter of a." and not judged[0]["kept"] and not judged[0]["base_failed"]
    assert judged[100]["text"].startswith("And what") and judged[100]["kept"]


def test_an_empty_table(spark):
    assert judge_documents(documents(spark, [])).count() == 0
