"""Tests that the shared row comparison helper detects each kind of mismatch."""

import math

import pytest

from tests.comparison import assert_same_rows

ROWS = [(1, "a", 0.5), (1, "a", 0.5), (2, None, math.nan)]


def test_ignores_row_order_and_floating_point_error():
    assert_same_rows(
        ROWS, [(2, None, float("nan")), (1, "a", 0.5 + 1e-12), (1, "a", 0.5)]
    )


@pytest.mark.parametrize(
    "other",
    [
        ROWS[1:],
        [*ROWS[1:], ROWS[2]],
        [(1, "a", 0.500001), *ROWS[1:]],
        [(1, "a ", 0.5), *ROWS[1:]],
        [*ROWS[:2], (2, None, None)],
    ],
)
def test_detects_mismatched_rows(other):
    with pytest.raises(AssertionError):
        assert_same_rows(ROWS, other)
