import numpy as np
import pytest

from assaymill.definitions import get_sql_definition
from assaymill.learning.segments import customer_segments, segment
from tests.support import assert_matches_sql, to_multiset, create_df


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_segments_are_compact_converged_and_ordered_by_revenue(spark, data_dir, size):
    result_df = customer_segments(spark, str(data_dir / size))
    assert_matches_sql(
        result_df.drop("segment"), data_dir / size, get_sql_definition("buying_habits")
    )

    rows = np.array(result_df.drop("customer_id").collect(), dtype=float)
    log_features = np.log1p(rows[:, :3])
    labels = rows[:, 3].astype(int) - 1
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(labels) == set(range(5))

    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.4 * (points**2).sum()
    revenues = [rows[labels == label, 2].mean() for label in range(5)]
    assert revenues == sorted(revenues)


@pytest.mark.parametrize("values", [[], [4, 4], [9, 0, 0, 3], [0] * 500 + [1, 2, 3, 4]])
def test_segment_count_is_capped_by_distinct_points(spark, values):
    df = create_df(spark, [(value, 7) for value in values], "spent int, constant int")
    result_df = segment(df, ["spent", "constant"], 5, order_by="spent").select(
        "spent", "segment"
    )
    assert to_multiset(result_df) == to_multiset(
        (value, sorted(set(values)).index(value) + 1) for value in values
    )
