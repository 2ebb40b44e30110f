"""Tests comparing the generic operators with plain Python implementations on skewed data."""

from __future__ import annotations

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from courtmart.operators.components import connected_components
from courtmart.operators.edit_distance import find_nearest_entries
from courtmart.operators.ids import assign_dense_ids, assign_ids_by_key
from courtmart.operators.joins import salted_join
from courtmart.operators.sequences import (
    SequenceSpec,
    with_preceding_max,
    with_running_sums,
    runs,
    with_rolling_sums,
)
from courtmart.operators.winners import first_per_key, first_per_key_with_count
from courtmart.scratch import Scratch
from tests.brute_force.names import find_components, edit_distance
from tests.support import assert_same_rows, make_df, collect_sorted_rows

STEP_SEQUENCING = SequenceSpec(["key"], "block", ["step"])


@pytest.fixture(scope="module")
def series() -> dict[str, list[int]]:
    rng = random.Random(1)
    return {
        "hot": [rng.choice([0, 0, 0, 1, 7]) for _ in range(300)],
        "constant": [4] * 30,
        "single": [2],
    }


@pytest.fixture(params=[1, 7, 1000])
def steps(request, spark, series):
    rows = [
        (key, i // request.param, i, value)
        for key, values in series.items()
        for i, value in enumerate(values)
    ]
    return make_df(
        spark, "key string, block int, step int, value int", rows
    ).repartition(5)


def test_first_per_key_treats_null_keys_as_equal(spark):
    df = make_df(
        spark,
        "a string, b string, at int, note string",
        [
            (None, "x", 2, "late"),
            (None, "x", 1, None),
            ("x", None, 3, "other key"),
            (None, None, 4, "alone"),
        ],
    )
    expected = [
        (None, "x", 1, None, 2),
        ("x", None, 3, "other key", 1),
        (None, None, 4, "alone", 1),
    ]
    assert_same_rows(
        first_per_key_with_count(df, ["a", "b"], ["at"], "copies"), expected
    )
    assert_same_rows(
        first_per_key(df, ["a", "b"], ["at"]), [row[:-1] for row in expected]
    )


def test_running_aggregates_are_independent_of_block_size(steps, series):
    assert_same_rows(
        with_running_sums(steps, STEP_SEQUENCING, total=F.col("value")).select(
            "key", "step", "total"
        ),
        [
            (key, *total)
            for key, values in series.items()
            for total in enumerate(accumulate(values))
        ],
    )
    assert_same_rows(
        with_preceding_max(steps, STEP_SEQUENCING, high=F.col("value")).select(
            "key", "step", "high"
        ),
        [
            (key, i, max(values[:i], default=None))
            for key, values in series.items()
            for i in range(len(values))
        ],
    )


def test_runs_are_independent_of_block_size(steps, series):
    runs_df = runs(
        steps,
        STEP_SEQUENCING,
        "value",
        length=(F.sum, F.lit(1)),
        start=(F.min, F.col("step")),
    )
    expected = [
        (key, value, len(list(run)))
        for key in sorted(series)
        for value, run in groupby(series[key])
    ]
    assert (
        runs_df.orderBy("key", "start").select("key", "value", "length").collect()
        == expected
    )
    last_values_df = runs_df.groupBy("key").agg(F.max_by("value", "closed_block"))
    assert_same_rows(
        last_values_df, [(key, values[-1]) for key, values in series.items()]
    )


@pytest.mark.parametrize("steps", [1], indirect=True)
@pytest.mark.parametrize("block_size", [1, 16])
def test_rolling_sums_span_block_boundaries(steps, series, block_size):
    assert_same_rows(
        with_rolling_sums(
            steps, ["key"], "step", 10, block_size=block_size, recent=F.col("value")
        ).select("key", "step", "recent"),
        [
            (key, i, sum(values[max(0, i - 9) : i + 1]))
            for key, values in series.items()
            for i in range(len(values))
        ],
    )


def test_dense_ids_are_consecutive_for_duplicate_rows_regardless_of_file_splits(
    spark, settings
):
    with Scratch(spark) as scratch:
        saved_df = scratch.save(
            spark.range(5000, numPartitions=7).select((F.col("id") % 3).alias("copy"))
        )
        rows_with_ids = collect_sorted_rows(assign_dense_ids(saved_df, "id", after=10))
        settings({"spark.sql.files.maxPartitionBytes": "200"})
        assert (
            collect_sorted_rows(assign_dense_ids(saved_df, "id", after=10))
            == rows_with_ids
        )
    assert sorted(row_id for _, row_id in rows_with_ids) == list(range(11, 5011))


def test_keyed_ids_are_unique_and_independent_of_partitioning(spark):
    keys_df = spark.range(20_000).toDF("key")
    rows_with_ids = collect_sorted_rows(
        assign_ids_by_key(keys_df, "id", ["key"], after=99)
    )
    assert rows_with_ids == collect_sorted_rows(
        assign_ids_by_key(keys_df.repartition(3), "id", ["key"], after=99)
    )
    assert len({row_id for _, row_id in rows_with_ids if row_id > 99}) == 20_000


def test_salted_join_matches_inner_join_and_spreads_hot_key_across_partitions(spark):
    probes_df = make_df(
        spark,
        "key int, probe int",
        [(0, i) for i in range(20)] + [(1, 0), (2, 0), (None, 0)],
    )
    entries_df = make_df(
        spark,
        "key int, entry int",
        [(0, i % 150) for i in range(200)] + [(1, 0), (3, 0), (None, 0)],
    )
    joined_df = salted_join(probes_df, entries_df, "key", tasks=8, slice_size=10)
    assert_same_rows(joined_df, probes_df.join(entries_df, "key"))
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 20 * 200 / 2
    )


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = (
        [(i, i + 1) for i in range(60)]
        + [(500, 501 + i) for i in range(100)]
        + [(1, 0), (1, 1)]
    )
    edges += [(1000 + rng.randrange(150), 1200 + rng.randrange(50)) for _ in range(90)]
    node_labels = collect_sorted_rows(
        connected_components(
            make_df(spark, "a int, b int", [*edges, (7777, 7777), (8888, None)])
        )
    )
    components = {
        node: {other for other, other_label in node_labels if other_label == label}
        for node, label in node_labels
    }
    assert components == find_components(
        {node for edge in edges for node in edge}, edges
    )


@pytest.mark.parametrize("max_edits", [1, 4])
def test_nearest_entries_match_brute_force(spark, max_edits):
    rng = random.Random(max_edits)

    def random_string(max_length: int) -> str:
        return "".join(rng.choices("abcdeé 𝒜", k=rng.randint(0, max_length)))

    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randint(0, 6)):
            pos = rng.randint(0, len(text))
            text = text[:pos] + random_string(1) + text[pos + rng.randint(0, 1) :]
        return text

    entries = [random_string(20) for _ in range(100)] + ["", "a"]
    texts = {apply_random_edits(rng.choice(entries)) for _ in range(600)} | {
        random_string(30) for _ in range(30)
    }
    best_matches = {
        text: min(
            (edit_distance(text, entry, 4), rank) for rank, entry in enumerate(entries)
        )
        for text in texts
    }
    result_df = find_nearest_entries(
        make_df(spark, "text string", [(text,) for text in (*texts, *texts, None)]),
        make_df(spark, "rank int, entry string", enumerate([*entries, None, *entries])),
        max_edits,
    )
    assert {edits for edits, _ in best_matches.values()} >= set(range(6))
    assert_same_rows(
        result_df.select("text", "edits", "rank"),
        [
            (text, *match)
            for text, match in best_matches.items()
            if match[0] <= max_edits
        ],
    )
