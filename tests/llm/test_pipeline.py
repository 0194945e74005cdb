"""The stages run in order over odd documents; what each drops is gone and the rest is encoded."""

from __future__ import annotations

import pytest

from tests.llm.conftest import documents

import corpus_pipeline

ITEM = "which river crosses the old town before it meets the northern sea near the harbour wall"


@pytest.mark.parametrize("empty", [False, True])
def test_documents_pass_all_stages(spark, tmp_path, odd_rows, empty):
    own = lambda i: " ".join(f"word{i * 100 + k}" for k in range(60))
    rows = [(50, own(1)), (51, own(1) + " more"), (52, f"{own(2)}\n{ITEM}"), (53, own(3)), (54, "too short"), (55, f"{own(3)}\n{own(4)}")]
    documents(spark, [] if empty else odd_rows + rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    result = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect() if r["doc_id"] is not None and r["doc_id"] >= 50}
    assert set(result) == (set() if empty else {50, 53, 55})
    if not empty:
        assert result[55]["text"] == own(4) and result[55]["n_chars"] == len(own(4)) and len(result[50]["input_ids"]) > 60
