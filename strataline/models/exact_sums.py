"""Sums of doubles that are exact, and therefore the same in any order and on any number of tasks.

The binary digits of a value are dealt into bins by their exponent, and each bin is added up as a 64-bit integer, after
Demmel and Nguyen, "Parallel reproducible summation" (2015). Only occupied bins are kept. More rows make the bins
narrower and a far value adds one or two, but neither costs any other value a digit.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from typing import NamedTuple

import numpy as np

# Per exponent e, how many units of 2^e each value holds.
Digits = Mapping[int, np.ndarray]

# Means that differ by less than this share of their size differ only by rounding.
MEAN_ROUNDING = 2.0**-50

_SUM_BITS = 62


def _scale_by_power_of_two(values: np.ndarray, exponent: int) -> np.ndarray:
    """Times 2^exponent. A product is several times faster than `ldexp`, but its factor must be a double."""
    return (
        values * 2.0 ** exponent if abs(exponent) < 1000 else np.ldexp(values, exponent)
    )


def _extract_digit(rest: np.ndarray, exponent: int) -> np.ndarray:
    """Take the whole units of 2^exponent out of `rest`."""
    digit = np.trunc(_scale_by_power_of_two(rest, -exponent))
    rest -= _scale_by_power_of_two(digit, exponent)
    return digit.astype(np.int64)


class ExponentBins(NamedTuple):
    """Bins of `width` binary digits each, one of which ends just below 2^top."""

    top: int
    width: int

    @classmethod
    def for_sums(cls, n_terms: float, usual_size: float) -> ExponentBins:
        """Bins that `n_terms` values cannot overflow. Values up to `usual_size` need the fewest; any value fits."""
        return cls(
            math.frexp(usual_size)[1], _SUM_BITS - math.ceil(n_terms).bit_length()
        )

    @classmethod
    def for_integers(cls, n_terms: float) -> ExponentBins:
        """The same for whole numbers, which need the fewest bins if one begins at 1."""
        return cls.for_sums(n_terms, 0)

    def split(self, values: np.ndarray) -> Digits:
        """The digits of finite values in all bins that they occupy, and in at least one."""
        if not np.isfinite(values).all():
            raise ValueError("Only finite numbers can be summed exactly")
        digits, rest = {}, values.astype(np.float64)
        while (largest := np.abs(rest).max(initial=0)) or not digits:
            exponent = self.top - self.width * (
                (self.top - math.frexp(largest)[1]) // self.width + 1
            )
            digits[exponent] = _extract_digit(rest, exponent)
        return digits


def split_into_digits(values: np.ndarray, exponents: Iterable[int]) -> list[np.ndarray]:
    """`ExponentBins.split` where the occupied bins, highest first, are known already."""
    rest = values.astype(np.float64)
    return [_extract_digit(rest, exponent) for exponent in exponents]


def to_double(digits: Digits) -> np.ndarray:
    """The values that digits, or their sums and differences, stand for. Only this step rounds."""
    lowest, *higher = (
        _scale_by_power_of_two(digits[exponent], exponent)
        for exponent in sorted(digits)
    )
    return sum(higher, lowest)


def narrowed(digits: np.ndarray) -> np.ndarray:
    """Digits in the smallest type that holds them, to be stored."""
    return digits.astype(np.min_scalar_type(-int(np.abs(digits).max(initial=0)) - 1))
