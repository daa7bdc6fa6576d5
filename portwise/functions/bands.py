"""Classifiers shared by staging and marts. The first matching band wins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Turnaround bands: (upper bound in hours, exclusive; id; label). Anything else is band 4.
TURNAROUND_BANDS = [(24, 1, "Fast (<24h)"), (48, 2, "Normal (24-48h)"), (72, 3, "Slow (48-72h)")]
TURNAROUND_LAST = (4, "Very Slow (>72h)")

# Waiting bands: exactly 0, then inclusive upper bounds in hours.
WAITING_NONE = "No Wait"
WAITING_BANDS = [(6, "Short (<6h)"), (24, "Medium (6-24h)")]
WAITING_LAST = "Long (>24h)"

# Cargo value tiers: inclusive lower bounds in USD, highest first.
VALUE_TIERS = [
    (10_000_000, "High Value (≥$10M)"),
    (1_000_000, "Medium Value ($1M–$10M)"),
    (100_000, "Standard ($100k–$1M)"),
]
VALUE_LAST = "Low Value (<$100k)"

# Cargo family by cargo type key.
CARGO_FAMILIES = {
    1: "Container", 2: "Container", 3: "Reefer", 4: "Dry Bulk", 5: "Liquid Bulk",
    6: "RoRo", 7: "Break Bulk", 8: "Hazardous",
}
CARGO_FAMILY_OTHER = "Other"

# Direction names by direction key.
DIRECTIONS = {1: "Import", 2: "Export", 3: "Transshipment", 4: "Coastal"}


def turnaround_band_id(hours: Column) -> Column:
    expr = None
    for bound, band_id, _ in TURNAROUND_BANDS:
        expr = (F.when if expr is None else expr.when)(hours < bound, F.lit(band_id))
    return expr.otherwise(F.lit(TURNAROUND_LAST[0]))


def turnaround_band(hours: Column) -> Column:
    """Band label; a NULL turnaround matches no bound and so falls in the last band."""
    expr = None
    for bound, _, label in TURNAROUND_BANDS:
        expr = (F.when if expr is None else expr.when)(hours < bound, F.lit(label))
    return expr.otherwise(F.lit(TURNAROUND_LAST[1]))


def waiting_band(hours: Column) -> Column:
    expr = F.when(hours == 0, F.lit(WAITING_NONE))
    for bound, label in WAITING_BANDS:
        expr = expr.when(hours <= bound, F.lit(label))
    return expr.otherwise(F.lit(WAITING_LAST))


def value_tier(usd: Column) -> Column:
    expr = None
    for bound, label in VALUE_TIERS:
        expr = (F.when if expr is None else expr.when)(usd >= bound, F.lit(label))
    return expr.otherwise(F.lit(VALUE_LAST))


def _lookup(mapping: dict[int, str], key: Column) -> Column:
    return F.try_element_at(F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))]), key)


def cargo_family(cargo_type_key: Column) -> Column:
    return F.coalesce(_lookup(CARGO_FAMILIES, cargo_type_key), F.lit(CARGO_FAMILY_OTHER))


def direction_name(direction_key: Column) -> Column:
    return _lookup(DIRECTIONS, direction_key)
