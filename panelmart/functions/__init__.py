"""Column-level building blocks: name repair, parsing, keys and rounding."""

from panelmart.functions.keys import composite_key, diagnostic_key, lineage_id
from panelmart.functions.names import (
    OFFICIAL_STATE_NAMES,
    STATE_RULES,
    canonical_name,
    clean_name,
    normalize_name,
    matches_any_rule,
    repaired_state,
)
from panelmart.functions.parsing import extract_year, parse_decimal, whole_count, is_decimal_text
from panelmart.functions.rounding import round_half_away

__all__ = [
    "OFFICIAL_STATE_NAMES",
    "STATE_RULES",
    "canonical_name",
    "clean_name",
    "composite_key",
    "diagnostic_key",
    "extract_year",
    "is_decimal_text",
    "lineage_id",
    "matches_any_rule",
    "normalize_name",
    "parse_decimal",
    "repaired_state",
    "round_half_away",
    "whole_count",
]
