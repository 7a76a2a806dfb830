"""Composite keys built from several columns joined by a pipe."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelmart.functions.names import _FIRST_BACKSLASH_S_RUN

SEP = "|"


def _text(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("string"), F.lit(""))


def lineage_id(*parts: Column | str) -> Column:
    """Parts joined by ``|``, a NULL part taken as empty text; case and spaces kept."""
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(SEP))
        pieces.append(_text(p))
    return F.concat(*pieces)


def composite_key(*parts: Column | str) -> Column:
    """Parts joined by ``|`` (NULL as empty text), trimmed of spaces and lower-cased."""
    return F.lower(F.trim(lineage_id(*parts)))


def diagnostic_key(*parts: Column | str) -> Column:
    """Raw parts joined by ``|`` and normalised once as a whole.

    The normalisation trims spaces, turns the first backslash-``s`` run into a
    space, deletes the first character outside ``[a-z0-9| ]`` and lower-cases.
    """
    step = F.regexp_replace(F.trim(lineage_id(*parts)), _FIRST_BACKSLASH_S_RUN, "$1 ")
    step = F.regexp_replace(step, r"^([a-z0-9| ]*)[^a-z0-9| ]", "$1")
    return F.lower(step)
