"""State and district name normalisation and repair.

Two normalisations exist:

* ``normalize_name`` reproduces the cleaning that the published models apply.
  It trims spaces, turns the first backslash-``s`` run into a space, deletes
  only the *first* character outside ``[a-z0-9\\]`` and then lower-cases.
  Because the deletion happens before lower-casing, a capitalised name loses
  its initial (``West Bengal`` -> ``est bengal``); the repair rules below map
  such damaged names back to their canonical form.
* ``clean_name`` is the intended cleaning: lower-case, drop everything that is
  not an ASCII letter, digit or white space, collapse white-space runs and trim.

All functions return Column expressions, so they run inside whole-stage
codegen on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Name repair rules, in priority order: (fragment, canonical name). The first
# rule whose fragment occurs in a normalised name gives the canonical name.
# Each fragment is the canonical name without its first letter, except for
# the two islands/union-territory names whose fragments are shorter.
STATE_RULES: tuple[tuple[str, str], ...] = (
    ("hhattisgarh", "chhattisgarh"),
    ("runachal pradesh", "arunachal pradesh"),
    ("harkhand", "jharkhand"),
    ("ndhra pradesh", "andhra pradesh"),
    ("aryana", "haryana"),
    ("disha", "odisha"),
    ("imachal pradesh", "himachal pradesh"),
    ("ujarat", "gujarat"),
    ("handigarh", "chandigarh"),
    ("aharashtra", "maharashtra"),
    ("ammu and kashmir", "jammu and kashmir"),
    ("ssam", "assam"),
    ("ajasthan", "rajasthan"),
    ("arnataka", "karnataka"),
    ("erala", "kerala"),
    ("anipur", "manipur"),
    ("izoram", "mizoram"),
    ("agaland", "nagaland"),
    ("ikkim", "sikkim"),
    ("ripura", "tripura"),
    ("est bengal", "west bengal"),
    ("elhi", "delhi"),
    ("ttarakhand", "uttarakhand"),
    ("uducherry", "puducherry"),
    ("unjab", "punjab"),
    ("akshadweep", "lakshadweep"),
    ("ndaman", "andaman and nicobar islands"),
    ("he dadra", "dadra and nagar haveli and daman and diu"),
    ("eghalaya", "meghalaya"),
    ("adhya pradesh", "madhya pradesh"),
    ("ttar pradesh", "uttar pradesh"),
    ("ihar", "bihar"),
)

# Official names used for nearest-name suggestions: every rule name plus the
# four states that have no repair rule.
OFFICIAL_STATE_NAMES: tuple[str, ...] = tuple(sorted(
    {name for _, name in STATE_RULES} | {"goa", "ladakh", "tamil nadu", "telangana"}
))

# Java regex pieces for the published normalisation.
_FIRST_BACKSLASH_S_RUN = r"(?s)^(.*?)\\s+"
_FIRST_OUTSIDE_CLASS = r"^([a-z0-9\\]*)[^a-z0-9\\]"
# Words that the intended normalisation leaves as they are; possessive, so that long names need no stack.
_CLEAN_WORDS = r"^[a-z0-9]++(?: [a-z0-9]++)*+\z"
INT32_MAX = 2 ** 31 - 1


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _null_only_for_null(raw: Column | str, name: Column) -> Column:
    """``name``, written so that the optimizer turns a test for NULL into one of the raw column (see ``repaired_state``)."""
    return F.when(_as_col(raw).isNotNull(), F.coalesce(name, F.lit("")))


def normalize_name(c: Column | str) -> Column:
    """Published normalisation: trim, first ``\\s+`` -> space, drop first char outside ``[a-z0-9\\]``, lower.

    NULL stays NULL. Both replacements touch only the first match, which is
    why they are anchored at the start of the string and keep the prefix.
    """
    trimmed = F.trim(_as_col(c))
    # The backslash rule can only match when a backslash is present; testing
    # for one is much cheaper than running the expression on every row.
    step = F.when(trimmed.contains("\\"), F.regexp_replace(trimmed, _FIRST_BACKSLASH_S_RUN, "$1 ")).otherwise(trimmed)
    step = F.regexp_replace(step, _FIRST_OUTSIDE_CLASS, "$1")
    # Most names begin with a capital, which is then the character to delete.
    capital = F.ascii(trimmed).between(ord("A"), ord("Z")) & ~trimmed.contains("\\")
    return _null_only_for_null(c, F.lower(F.when(capital, F.substring(trimmed, 2, INT32_MAX)).otherwise(step)))


def clean_name(c: Column | str) -> Column:
    """Intended normalisation: lower, keep ``[a-z0-9]`` and ASCII white space, collapse runs, trim."""
    lower = F.lower(_as_col(c))
    step = F.regexp_replace(lower, r"[^a-z0-9 \t\n\r\x0B\f]", "")
    step = F.regexp_replace(step, r"[ \t\n\r\x0B\f]+", " ")
    # Most names need no more than lower case, and seeing that is much cheaper than replacing.
    return _null_only_for_null(c, F.when(lower.rlike(_CLEAN_WORDS), lower).otherwise(F.regexp_replace(step, r"^ | $", "")))


def canonical_name(c: Column | str, rules: tuple[tuple[str, str], ...] = STATE_RULES) -> Column:
    """Map a normalised name to its canonical form with the first matching rule; others pass through."""
    c = _as_col(c)
    expr = None
    for fragment, name in rules:
        cond = c.contains(fragment)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(c)


def repaired_state(raw: Column | str, normalized: Column | str,
                   rules: tuple[tuple[str, str], ...] = STATE_RULES) -> Column:
    """Canonical state from a raw name and its normalised form, written so Catalyst can prove its NULLs.

    Equal to ``canonical_name(normalized)``: the normalisation of a non-NULL
    name is never NULL. Spelling that out (a raw-NULL test outside, an
    ``ELSE coalesce(normalized, '')`` inside) lets the optimizer simplify
    ``state_clean IS NOT NULL`` to ``State IS NOT NULL``, which reaches the
    Parquet scan. Written as a bare CASE, that filter would instead be pushed
    below the projection and expanded into the rules with the normalisation's
    regular expressions inlined into every branch.
    """
    raw, normalized = _as_col(raw), _as_col(normalized)
    expr = None
    for fragment, name in rules:
        cond = normalized.contains(fragment)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.when(raw.isNotNull(), expr.otherwise(F.coalesce(normalized, F.lit(""))))


def matches_any_rule(c: Column | str, rules: tuple[tuple[str, str], ...] = STATE_RULES) -> Column:
    """True when any rule fragment occurs in the name (NULL for a NULL name)."""
    c = _as_col(c)
    return reduce(lambda a, b: a | b, [c.contains(fragment) for fragment, _ in rules])
