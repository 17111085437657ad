from collections import Counter

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from assaymill.llm.mixing import mix_documents, named_weights, plan_mix, cyclic_weights
from assaymill.llm.queries import source_mix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    document,
    documents,
    sample_rows,
    split_words,
)
from tests.support import to_multiset

SOURCE_WEIGHTS = cyclic_weights((1, 2, 3))


def compute_expected_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: 1 + n % 3 for n, source in enumerate(sorted_sources)}, {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = sizes.total() - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def assert_meets_targets(plan_rows, input_rows):
    assert to_multiset((row.doc_id, row.size) for row in plan_rows) == to_multiset(
        (row[0], len(split_words(row[1]))) for row in input_rows
    )
    sizes = Counter()
    for row in input_rows:
        sizes[row[3]] += len(split_words(row[1]))
    for source, target in compute_expected_targets(sizes).items():
        source_rows = [row for row in plan_rows if row.source == source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        epochs = target // max(sizes[source], 1)
        assert all(row.copies in (epochs, min(epochs + 1, 3)) for row in source_rows)
        assert all(row.taken == row.copies * row.size for row in source_rows)


def test_redistributes_excess_budget_until_no_source_exceeds_cap(
    spark, native, no_broadcasts
):
    counts = {"B": 900, "a": 3, "b": 110, "é": 40, "～": 70, "🎁": 400, None: 95}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        document(n, "w " * (1 + n % 9), source=source)
        for n, source in enumerate(sources)
    ]
    rows += [
        document(-1, None, source="wordless"),
        *[document(-2, "w w", source="B")] * 800,
    ]
    assert_meets_targets(
        plan_mix(documents(spark, rows), SOURCE_WEIGHTS).collect(), rows
    )


def test_sampling_is_weighted_by_document_quality(spark):
    docs_df = documents(spark, [document(n, "word") for n in range(20_000)])
    quality = expr("if(doc_id % 2 = 0, 1, 3)")
    plan_df = plan_mix(
        docs_df, named_weights({"web": 1}), budget_share=0.3, quality=quality
    )
    low_rate, high_rate = (
        row[1] for row in sorted(plan_df.groupBy(quality).avg("copies").collect())
    )
    assert low_rate + high_rate == pytest.approx(0.6)
    assert 1 - high_rate == pytest.approx((1 - low_rate) ** 3, abs=0.03)


def test_edge_case_mix_matches_plan_regardless_of_partitioning(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    plan_rows = plan_mix(docs_df, SOURCE_WEIGHTS).collect()
    assert_meets_targets(plan_rows, EDGE_CASE_ROWS)
    mixed_rows = mix_documents(
        documents(spark, EDGE_CASE_ROWS[::-1]).repartition(5), SOURCE_WEIGHTS
    ).collect()
    assert set(mixed_rows) <= set(docs_df.collect())
    assert Counter(row.doc_id for row in mixed_rows) == Counter(
        row.doc_id for row in plan_rows for _ in range(row.copies)
    )


def test_heavily_duplicated_row_does_not_skew_output_partitions(spark, native):
    docs_df = documents(spark, [document(1, "a b")] * 40_000 + [document(2, "c")])
    plan_df = plan_mix(docs_df, named_weights({"web": 1}), budget_share=2)
    mixed_df = mix_documents(docs_df, named_weights({"web": 1}), budget_share=2)
    for df, total in ((plan_df, 40_001), (mixed_df, 80_002)):
        partition_sizes = [
            row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == total and max(partition_sizes) < total / 3


def test_excludes_sources_without_weight_even_when_under_budget(spark):
    rows = [document(1, "a b", source=None), document(2, "w " * 99)]
    plan_df = plan_mix(documents(spark, rows), named_weights({None: 2}))
    assert to_multiset(plan_df.select("doc_id", "target", "copies")) == to_multiset(
        [(1, 6, 3), (2, 0, 0)]
    )


def test_sample_corpus_meets_source_targets(spark, data_dir):
    dataset_dir = data_dir / "sf0.01"
    assert_meets_targets(
        source_mix(spark, str(dataset_dir)).collect(), sample_rows(dataset_dir)
    )
