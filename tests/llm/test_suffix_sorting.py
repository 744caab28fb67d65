import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from smeltwork.llm.suffix_sorting import (
    DIFFERENCE_COVER,
    COVER_PERIOD,
    sort_bucket,
    suffix_array,
)

run = st.tuples(st.lists(st.sampled_from([0, 1, 255]), max_size=5), st.integers(1, 60))
repetitive_bytes = st.lists(run, max_size=5).map(
    lambda runs: bytes(byte for pattern, count in runs for byte in pattern * count)
)


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % COVER_PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(COVER_PERIOD))


@settings(deadline=None)
@given(repetitive_bytes)
def test_suffix_array_sorts_all_suffixes(data):
    expected = sorted(range(len(data)), key=lambda start: data[start:])
    assert suffix_array(np.array(list(data), np.int64)).tolist() == expected


@settings(deadline=None)
@given(repetitive_bytes, st.integers(1, 4))
def test_sort_bucket_orders_suffixes_with_long_common_prefixes(data, stride):
    bucket = np.arange(0, len(data), stride)
    expected = sorted(bucket.tolist(), key=lambda start: data[start:])
    assert sort_bucket(np.frombuffer(data, np.uint8), bucket).tolist() == expected
