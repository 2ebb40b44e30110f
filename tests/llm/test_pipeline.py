from __future__ import annotations

from collections import Counter

import corpus_pipeline
from courtmart.scratch import stored
from tests.llm.corpus import (
    COLUMNS,
    documents,
    make_edge_case_documents,
    generate_text,
    row,
)
from tests.support import make_df


def collect_stage_results(spark, docs) -> dict[str, list]:
    results, input_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stored(stage(spark, docs, ""))
        results[name] = docs.collect()
    return results


def ids(rows) -> Counter:
    return Counter(record.doc_id for record in rows)


def test_each_stage_filters_expected_content_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr("courtmart.llm.frames._MAX_BROADCAST_ROWS", 0)
    passage = generate_text(99, 60)
    texts = [generate_text(seed, 200) for seed in range(30)]
    texts[3:5] = [f"{text}\n{passage}" for text in texts[3:5]]
    texts += [texts[0], f"{texts[1]} more", "too short", generate_text(50, 200).upper()]
    rows = [
        row(doc_id, text, source="b" if doc_id < 10 else "a")
        for doc_id, text in enumerate(texts)
    ]
    results = collect_stage_results(spark, make_df(spark, COLUMNS, rows))
    assert ids(results["quality_rules"]) == Counter(range(32))
    assert (
        ids(results["near_duplicates"])
        == ids(results["repeated_lines"])
        == Counter(range(30))
    )
    changed_docs = [
        doc for doc in results["repeated_lines"] if doc.text != texts[doc.doc_id]
    ]
    assert changed_docs == [row(4, f"{generate_text(4, 200)}\n", source="b")]
    assert Counter(doc.source for doc in results["source_mix"]) == {"a": 10, "b": 20}
    assert ids(results["packing"]) == ids(results["source_mix"])


def test_all_stages_handle_edge_case_rows_and_column_name_collisions(spark):
    results = collect_stage_results(spark, make_edge_case_documents(spark))
    assert ids(results["quality_rules"]) == {5: 1, 7: 1, 8: 3, None: 1}
    assert (
        ids(results["near_duplicates"])
        == ids(results["repeated_lines"])
        == {5: 1, 7: 1, 8: 2, None: 1}
    )
    assert all(set(doc[5:]) == {"extra"} for doc in results["source_mix"])
    assert ids(piece for piece in results["packing"] if piece.start == 0) == ids(
        results["source_mix"]
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
