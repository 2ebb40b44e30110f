from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from courtmart.llm import queries
from courtmart.llm.quality_rules import (
    BASE_METRICS,
    jensen_shannon_distance,
    evaluate_quality,
    filter_by_quality,
)
from courtmart.statements import statement
from tests.llm.corpus import (
    COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
    row,
)
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    get_test_data_path,
    collect_sorted_rows,
)

MEASURES = [*BASE_METRICS, "base_failed"]


def compute_measures_in_sql(table) -> list[tuple]:
    return (
        duckdb.connect()
        .register("documents", table)
        .sql(statement("text_measures"))
        .fetchall()
    )


def test_metrics_match_sql_and_verdicts_match_labels(spark):
    data_dir = str(get_test_data_path("sf0.01"))
    quality_df = queries.quality_verdicts(spark, data_dir)
    expected = compute_measures_in_sql(
        queries.read_table(spark, data_dir, "documents").toArrow()
    )
    assert_same_rows(quality_df.select("doc_id", *MEASURES), expected)
    labelled_df = quality_df.filter("n_words >= 50").join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        collect_sorted_rows(
            labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert pass_rates[0] < 0.1 and pass_rates[1] > 0.99


def test_edge_case_rows_use_only_base_rules_without_reference(spark):
    quality_df = evaluate_quality(make_edge_case_documents(spark))
    expected = compute_measures_in_sql(
        make_arrow_table(
            COLUMNS,
            [
                row(doc_id, edge_case[1])
                for doc_id, edge_case in enumerate(EDGE_CASE_ROWS)
            ],
        )
    )
    assert_same_rows(
        quality_df.select(*MEASURES, "kept", "word_distance"),
        [(*r[1:], not r[-1], None) for r in expected],
    )
    assert evaluate_quality(documents(spark, [])).isEmpty()


def test_trusted_reference_filters_low_quality_majority(spark):
    # The low-quality texts are synthetic.
    rare_words = " ".join(
        word for word in generate_text(3, 600).split() if len(word) > 5
    )
    low_quality_texts = [
        generate_text(1, 300).upper(),
        generate_text(2, 300).replace(" ", " | "),
        rare_words,
        "a b c " * 40,
        generate_text(4, 49),
    ]
    trusted_df = documents(
        spark, [generate_text(seed, 300) for seed in range(100, 130)]
    )
    filtered_df = filter_by_quality(
        documents(
            spark, [generate_text(5, 50), generate_text(6, 3000), *low_quality_texts]
        ),
        trusted=trusted_df,
    )
    assert_same_rows(filtered_df.select("doc_id"), [(0,), (1,)])


def test_jensen_shannon_distance_ranges_from_zero_to_one(spark):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distances = (
        spark.range(1)
        .select(*(jensen_shannon_distance(F.lit(p), F.lit(q)) for p, q in pairs))
        .first()
    )
    assert list(distances) == pytest.approx([0, 1, 0.557923], abs=1e-6)
