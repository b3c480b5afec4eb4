"""Tests for exact summation with exponent bins, using rational arithmetic as the reference."""

from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strataline.models.exact_sums import (
    ExponentBins,
    split_into_digits,
    narrowed,
    to_double,
)

FINITE_FLOATS = st.floats(allow_nan=False, allow_infinity=False)


@settings(deadline=None, database=None)
@given(
    st.lists(FINITE_FLOATS, max_size=30),
    st.sampled_from([30, 10**6, 10**15]),
    FINITE_FLOATS,
)
def test_digits_add_up_to_exact_sum(values, n_terms, typical_magnitude):
    digits = ExponentBins.for_sums(n_terms, typical_magnitude).split(np.array(values))
    total = sum(
        int(bin_digits.sum()) * Fraction(2) ** exponent
        for exponent, bin_digits in digits.items()
    )
    assert total == sum(map(Fraction, values))
    assert to_double(digits).tolist() == values
    assert all(
        n_terms * int(np.abs(bin_digits).max(initial=0)) < 2**63
        for bin_digits in digits.values()
    )
    np.testing.assert_equal(
        split_into_digits(np.array(values), digits),
        list(map(narrowed, digits.values())),
    )


def test_outlier_adds_only_its_own_bins():
    values = np.random.default_rng(0).normal(size=1_000)
    bins = ExponentBins.for_sums(1_000, 8)
    assert (
        len(bins.split(values)) == 2 and len(bins.split(np.append(values, 1e250))) <= 4
    )


def test_rejects_non_finite_values():
    with pytest.raises(ValueError, match="finite"):
        ExponentBins.for_integers(2).split(np.array([1, np.inf]))
