"""Test the array helpers against plain NumPy or Python reference implementations."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tillroll.llm.support.arrays import stable_argsort

# Keys that often tie in their low bits, their high bits or both.
TIE_PRONE_KEYS = st.builds(
    lambda high, low: high << 62 | low, st.integers(0, 3), st.integers(0, 3)
)


@given(
    st.lists(st.integers(0, 2**64 - 1) | TIE_PRONE_KEYS, max_size=80)
    | st.lists(st.integers(0, 9))
)
def test_argsort_matches_python_stable_sort(values):
    keys = np.array(values, np.uint64)
    assert stable_argsort(keys).tolist() == sorted(
        range(len(values)), key=values.__getitem__
    )
    assert keys.tolist() == values
