"""Display labels: decoded product codes and person names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Product line codes and their names.
PRODUCT_LINE_NAMES = {"R": "Road", "M": "Mountain", "T": "Touring", "S": "Standard"}
# Product class codes and their names.
PRODUCT_CLASS_NAMES = {"H": "High", "M": "Medium", "L": "Low"}
# Product style codes and their names.
STYLE_NAMES = {"W": "Women", "M": "Men", "U": "Universal"}


def decode(code: Column, mapping: dict[str, str]) -> Column:
    """Exact, case-sensitive lookup; padded or unknown codes give NULL."""
    expr = None
    for key, label in mapping.items():
        expr = (F.when(code == key, F.lit(label)) if expr is None
                else expr.when(code == key, F.lit(label)))
    return expr


def full_name(*parts: Column) -> Column:
    """Parts joined by single spaces, NULL parts skipped, ends trimmed.

    Empty strings are not skipped, so an empty middle name leaves two spaces
    between first and last name; no parts at all give ``''``.
    """
    return F.trim(F.concat_ws(" ", *parts))
