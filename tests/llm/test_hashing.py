import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from assaymill.llm.hashing import build_shingle_sets, iter_text_slices, hash_words
from assaymill.llm.low_bits import pack_low_bits, matching_field_fraction
from tests.llm.corpus import lower, shingles_of, split_words

TEXTS = st.lists(
    st.none() | st.text("aAb é\n\t\x00 🎁", max_size=60), min_size=1, max_size=6
)
property_test_settings = settings(deadline=None, database=None, derandomize=True)


@property_test_settings
@given(TEXTS)
def test_hashes_match_iff_words_match(texts):
    hashes = hash_words(pa.array(["skipped", *texts], pa.string())[1:])
    words = [split_words(lower(text)) for text in texts]
    assert hashes.sizes.tolist() == list(map(len, words))
    pairs = set(zip(sum(words, []), hashes.values.tolist()))
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.values.tolist()))


@property_test_settings
@given(TEXTS, st.integers(1, 5))
def test_hashed_shingle_sets_preserve_intersection_sizes(texts, width):
    shingles = build_shingle_sets(pa.array(texts, pa.string()), width)
    actual = [
        set(hashes.tolist())
        for hashes in np.split(shingles.values, shingles.bounds[1:-1])
    ]
    expected = [shingles_of(text, width) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_slices_cover_all_rows_and_stay_near_target_size():
    texts = pa.array(["x" * 3000, None, "y" * 9000, "", "z", "z"])
    assert [len(texts[row_slice]) for row_slice in iter_text_slices(texts, 4096)] == [
        3,
        3,
    ]
    assert list(iter_text_slices(texts[:0])) == []


@property_test_settings
@given(st.sampled_from([1, 2, 4, 8]), st.integers(0, 99))
def test_matching_field_fraction_equals_unpacked_comparison(bits, seed):
    minima = np.random.default_rng(seed).integers(0, 2**64, (2, 128), np.uint64)
    expected = np.mean(minima[0] % 2**bits == minima[1] % 2**bits)
    assert matching_field_fraction(*pack_low_bits(minima, bits), bits) == expected
