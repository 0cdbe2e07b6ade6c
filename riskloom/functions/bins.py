"""Binning rules, represented as step functions so they share one binary search implementation."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.columns import quoted

Level = int | float | None


@dataclass(frozen=True)
class Steps:
    """A step function mapping ``x`` to ``levels[i]``, where ``i`` is the number of ascending ``cuts`` <= ``x``."""

    cuts: Sequence[float]
    levels: Sequence[Level]
    missing: Level = None

    def map(self, func: Callable[[Level], Level]) -> "Steps":
        """Return a copy with ``func`` applied to every level, including ``missing``."""
        return Steps(
            self.cuts, [func(level) for level in self.levels], func(self.missing)
        )

    def of(self, column: str) -> Column:
        """Apply the step function to a column using a balanced tree of comparisons."""
        quoted_name = quoted(column)

        def build_search_sql(low: int, high: int) -> str:
            if low == high:
                return _double_literal_sql(self.levels[low])
            mid = (low + high) // 2
            condition = f"{quoted_name} < {_double_literal_sql(float(self.cuts[mid]))}"
            return f"if({condition}, {build_search_sql(low, mid)}, {build_search_sql(mid + 1, high)})"

        return F.expr(
            f"if({quoted_name} IS NULL, {_double_literal_sql(self.missing)}, {build_search_sql(0, len(self.cuts))})"
        )


def _double_literal_sql(value: Level) -> str:
    if value is None:
        return "int(NULL)"
    if isinstance(value, int):
        return str(value)
    return f"{value!r}D" if math.isfinite(value) else f"double('{value}')"


def just_above(value: float) -> float:
    """Return the next representable double, so ``x >= just_above(v)`` is equivalent to ``x > v``."""
    return math.nextafter(value, math.inf)


def right_closed_bins(edges: Sequence[float], default: Level = None) -> Steps:
    """Build the zero-indexed, right-closed bins used at fit time: ``[e0, e1], (e1, e2], ...``.

    Null and out-of-range values map to ``default``. With fewer than two edges, all values map to ``default``.
    """
    if len(edges) < 2:
        return Steps([], [default], default)
    cuts = [edges[0], *map(just_above, edges[1:])]
    return Steps(cuts, [default, *range(len(edges) - 1), default], default)


def left_closed_bins(edges: Sequence[float], default: Level = None) -> Steps:
    """Build the left-closed bins used at transform time: ``[e0, e1), [e1, e2), ...``.

    The last bin includes both edges. A value on an inner edge falls one bin higher than with
    :func:`right_closed_bins`.
    """
    if len(edges) < 2:
        return Steps([], [default], default)
    cuts = [*edges[:-1], just_above(edges[-1])]
    return Steps(cuts, [default, *range(len(edges) - 1), default], default)


def open_ended_bins(edges: Sequence[float], missing: Level = None) -> Steps:
    """Build right-closed bins that assign out-of-range values to the first or last bin."""
    inner_cuts = [just_above(edge) for edge in edges[1:-1]]
    return Steps(inner_cuts, range(len(inner_cuts) + 1), missing)
