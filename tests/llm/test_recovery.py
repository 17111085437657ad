import pytest

import corpus_pipeline
from assaymill.llm import queries
from tests.outages import losing_shuffles
from tests.support import to_multiset


def collect_rounded(df):
    return to_multiset(
        [round(value, 5) if isinstance(value, float) else value for value in row]
        for row in df.collect()
    )


@pytest.mark.parametrize(
    ("query", "every"),
    [
        (queries.language_predictions, 1),
        (queries.quality_scores, 1),
        (queries.language_model_scores, 2),
        (queries.license_labels, 1),
        (corpus_pipeline.run, 2),
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, data_dir, query, every):
    dataset_dir = str(data_dir / "sf0.001")
    baseline = collect_rounded(query(spark, dataset_dir))
    with losing_shuffles(spark, every):
        assert collect_rounded(query(spark, dataset_dir)) == baseline
