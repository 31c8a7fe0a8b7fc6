"""Map codes, ranges and comparisons to report labels."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels for count comparison results.
MISSING_SIDE_LABEL = "Validar {absent}"
EQUAL_COUNTS_LABEL = "sin Diferencia"
LARGER_SIDE_LABEL = "El campo {larger} tiene mas registros que el {smaller}"
NO_COUNTS_LABEL = "evaluar"


def _first_matching_label(cases: Iterable[tuple[Column, str]]) -> Column:
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, F.when(*first))


def decode(code: Column, labels: Mapping[int, str]) -> Column:
    """Map a code to its label, or null if the code is unmapped."""
    return _first_matching_label(
        (code == value, label) for value, label in labels.items()
    )


def label_by_range(
    value: Column, range_labels: Mapping[tuple[int, int], str], default: str
) -> Column:
    """Return the label of the first inclusive range containing the value, or ``default`` if unmatched or null."""
    return _first_matching_label(
        (value.between(*bounds), label) for bounds, label in range_labels.items()
    ).otherwise(default)


def count_comparison_label(left: str, right: str) -> Column:
    """Return a label comparing the count columns ``left`` and ``right``. A null count means that side is missing."""
    labels_by_sign = {
        1: LARGER_SIDE_LABEL.format(larger=left, smaller=right),
        0: EQUAL_COUNTS_LABEL,
        -1: LARGER_SIDE_LABEL.format(larger=right, smaller=left),
    }
    return F.coalesce(
        decode(F.signum(F.col(left) - F.col(right)), labels_by_sign),
        F.when(F.isnotnull(left), MISSING_SIDE_LABEL.format(absent=right)),
        F.when(F.isnotnull(right), MISSING_SIDE_LABEL.format(absent=left)),
        F.lit(NO_COUNTS_LABEL),
    )
