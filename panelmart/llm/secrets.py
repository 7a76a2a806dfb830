"""Finding credentials in documents with one automaton for all rules.

All rules are compiled to one deterministic automaton, which passes over the
bytes of a batch once and tells where matches of each rule start. A rule's own
expression is then held against these places alone, to read off where the match
and its value end.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from panelmart.llm.automaton import compile_patterns, scan
from panelmart.llm.text_bytes import column_slices, text_bytes


@dataclass(frozen=True)
class Rule:
    """Matches of ``spans`` count leftmost first and without overlap; of those, ``group`` must have ``least`` characters."""

    kind: str
    spans: str
    group: int = 0
    least: int = 1
    any_case: bool = False


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2, least=6, any_case=True),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
FURTHER_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", least=40),
    Rule("hosting_token", r"gh[oprsu]_[A-Za-z0-9]+", least=40),
)


def matches(expression: re.Pattern[str], text: str, starts: list[int]) -> Iterator[re.Match[str]]:
    """Leftmost matches without overlap, given all places at which one may start."""
    at = 0
    while at < len(starts):
        match = expression.match(text, starts[at])
        if match:  # the automaton reads on into the next document
            yield match
        at = bisect_left(starts, match.end(), at + 1) if match else at + 1


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + FURTHER_RULES) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``.

    A span is written kind:start:end in code points, end exclusive; ``spans``
    joins all of them with commas, by start and then in the order of the rules.
    ``base_sha256`` is the digest of the same list over the three base rules,
    which the counts are about as well. Null and empty texts have no spans.
    Whole texts are read, however long. Repeated rows and further columns make
    no difference.
    """
    automaton = compile_patterns({r.kind: r.spans for r in rules}, frozenset(r.kind for r in rules if r.any_case))
    base = [r.kind for r in BASE_RULES]
    schema = StructType([
        StructField("doc_id", docs.schema["doc_id"].dataType),
        *(StructField(f"n_{kind}", LongType(), False) for kind in base),
        StructField("base_sha256", StringType(), False),
        StructField("spans", StringType(), False),
    ])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expressions = [re.compile(r.spans, re.ASCII | (re.IGNORECASE if r.any_case else 0)) for r in rules]
        for batch in column_slices(batches):
            data, offsets = text_bytes(batch["text"])
            starts, bits = scan(automaton, data)
            hit_docs = np.searchsorted(offsets, starts, side="right") - 1
            spans: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
            for doc in np.unique(hit_docs).tolist():
                hits = slice(*np.searchsorted(hit_docs, [doc, doc + 1]))
                # Characters begin at all bytes but those that continue one.
                characters = np.flatnonzero(data[offsets[doc] : offsets[doc + 1]] & 0xC0 != 0x80)
                places = np.searchsorted(characters, starts[hits] - offsets[doc])
                text = batch["text"][doc].as_py()
                for bit, (rule, expression) in enumerate(zip(rules, expressions)):
                    for match in matches(expression, text, places[bits[hits] >> bit & 1 == 1].tolist()):
                        if match.end(rule.group) - match.start(rule.group) >= rule.least:
                            spans[doc].append((match.start(), bit, match.end()))
            rows = []
            for doc in range(batch.num_rows):
                found = [(rules[bit].kind, start, end) for start, bit, end in sorted(spans.get(doc, ()))]
                kinds = [kind for kind, _, _ in found]
                listed = [f"{kind}:{start}:{end}" for kind, start, end in found]
                of_base = ",".join(x for x, kind in zip(listed, kinds) if kind in base)
                rows.append((*map(kinds.count, base), hashlib.sha256(of_base.encode()).hexdigest(), ",".join(listed)))
            columns = [pa.array(c) for c in zip(*rows)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], schema.names)

    return docs.select("doc_id", "text").mapInArrow(find, schema)
