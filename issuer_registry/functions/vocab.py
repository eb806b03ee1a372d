"""Whole-value vocabulary lookups as literal map columns.

The maps are small and fixed, so they are folded into the plan as constants;
no join or broadcast is needed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from issuer_registry import rules
from issuer_registry.functions.text import _c


def literal_map(mapping: Mapping) -> Column:
    """A ``MAP`` literal holding ``mapping``; values may be null."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.create_map(*pairs)


def lookup_or_keep(col: Column | str, mapping: Mapping) -> Column:
    """Mapped value when the text is a key (even when it maps to null), else the text."""
    m = literal_map(mapping)
    c = _c(col)
    return F.when(F.map_contains_key(m, c), F.element_at(m, c)).otherwise(c)


def lookup(col: Column | str, mapping: Mapping) -> Column:
    """Mapped value, null for unknown text."""
    return F.try_element_at(literal_map(mapping), _c(col))


def director_position(col: Column | str) -> Column:
    return lookup_or_keep(col, rules.DIRECTOR_POSITIONS)


def commissioner_position(col: Column | str) -> Column:
    return lookup_or_keep(col, rules.COMMISSIONER_POSITIONS)


def audit_position(col: Column | str) -> Column:
    return lookup_or_keep(col, rules.AUDIT_POSITIONS)


def holder_name(col: Column | str, mapping: Mapping = rules.PROFILE_HOLDER_NAMES) -> Column:
    """Canonical holder name; sentinels become null, unknown names pass."""
    return lookup_or_keep(col, mapping)


def holder_type(raw_type: Column | str, raw_name: Column | str) -> Column:
    """Canonical holder type: treasury stock by name, else the category map; null becomes ``-``."""
    mapped = lookup_or_keep(F.coalesce(_c(raw_type), F.lit("")), rules.HOLDER_TYPES)
    return F.when(_c(raw_name) == "Saham Treasury", F.lit("Treasury Stock")).otherwise(mapped)


def sub_sector_id(col: Column | str) -> Column:
    """Numeric subsector id of an exact, case-sensitive label; null when unknown."""
    return lookup(col, rules.SUB_SECTOR_IDS).cast("int")


def yes_no(col: Column | str) -> Column:
    """Boolean text to ``Yes``/``No``; anything else null."""
    c = F.lower(_c(col).cast("string"))
    return F.when(c == "true", F.lit("Yes")).when(c == "false", F.lit("No"))


def as_bool(col: Column | str) -> Column:
    """Boolean text to a boolean; anything else null."""
    c = F.lower(_c(col).cast("string"))
    return F.when(c == "true", F.lit(True)).when(c == "false", F.lit(False))


def operating_status(col: Column | str) -> Column:
    """Canonical subsidiary status from lower-cased text; other values kept."""
    m = literal_map(rules.OPERATING_STATUS)
    return F.coalesce(F.try_element_at(m, F.lower(_c(col))), _c(col))


def unit_label(col: Column | str) -> Column:
    """Canonical unit label from lower-cased text; other values kept."""
    m = literal_map(rules.UNIT_LABELS)
    return F.coalesce(F.try_element_at(m, F.lower(_c(col))), _c(col))
