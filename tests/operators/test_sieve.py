from functools import partial

import pytest

from assaymill.operators import sieve
from assaymill.operators.merge import match_keys
from tests.support import to_multiset, create_df


@pytest.mark.parametrize("words", [1, sieve.SIEVE_WORDS])
def test_prefilter_preserves_results_even_when_saturated(
    spark, no_broadcasts, monkeypatch, words
):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", words)
    keys = [None, None, -(2**63), 2**63 - 1, 7, *range(-200, 200)]
    excluded_keys = [None, *range(-200, 200, 9)]
    df = create_df(spark, [(key,) for key in keys], "id bigint")
    excluded_df = create_df(spark, [(key,) for key in excluded_keys], "id int")
    anti_join = partial(match_keys, others=excluded_df, keys=["id"], how="left_anti")
    unmatched_rows = to_multiset([(key,) for key in keys if key not in excluded_keys])
    assert (
        to_multiset(sieve.apply_to_matches(df, excluded_df, "id", anti_join))
        == unmatched_rows
    )
    assert (
        to_multiset(sieve.filter_possible_matches(df, excluded_df, "id"))
        >= to_multiset(df) - unmatched_rows
    )
