"""One deterministic automaton for many regular expressions, run over bytes.

Patterns are a subset of regular expressions over ASCII: literals, escapes,
``[...]`` classes, groups, ``|`` and the repetitions ``? * + {m} {m,} {m,n}``.
They are compiled together: parsed into one nondeterministic automaton,
made deterministic by subset construction and minimised by refining partitions.
``scan`` then walks all patterns at once, one step per byte. It walks from the
end of the data to its beginning, since that tells where matches start.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

Fragment = tuple[int, int]
ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}


class _Builder:
    """Builds the nondeterministic automaton: byte edges and empty edges between numbered states."""

    def __init__(self) -> None:
        self.edges: list[list[tuple[frozenset[int], int]]] = []
        self.empty: list[list[int]] = []

    def state(self) -> int:
        self.edges.append([])
        self.empty.append([])
        return len(self.edges) - 1

    def pattern(self, text: str, fold_case: bool) -> Fragment:
        self.text, self.at, self.fold_case = text, 0, fold_case
        fragment = self.choice()
        if self.at != len(text):
            raise ValueError(f"unexpected {text[self.at]!r} at {self.at} in {text!r}")
        return fragment

    def peek(self) -> str:
        return self.text[self.at : self.at + 1]

    def take(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def choice(self) -> Fragment:
        parts = [self.sequence()]
        while self.peek() == "|":
            self.take()
            parts.append(self.sequence())
        if len(parts) == 1:
            return parts[0]
        start, end = self.state(), self.state()
        for first, last in parts:
            self.empty[start].append(first)
            self.empty[last].append(end)
        return start, end

    def sequence(self) -> Fragment:
        start = end = self.state()
        while self.peek() not in ("", "|", ")"):
            begin = self.at
            item = self.item()
            least, most = self.repeats()
            after = self.at
            for n in range(max(least, most or 0, 1)):
                if n:  # a further copy of the same item
                    self.at = begin
                    item = self.item()
                    self.at = after
                first, last = item
                self.empty[end].append(first)
                following = self.state()
                self.empty[last].append(following)
                if n >= least:
                    self.empty[end].append(following)
                end = following
            if most is None:
                self.empty[end].append(first)
        return start, end

    def repeats(self) -> tuple[int, int | None]:
        mark = self.peek()
        if mark and mark in "?*+":
            self.take()
            return {"?": (0, 1), "*": (0, None), "+": (1, None)}[mark]
        if mark != "{":
            return 1, 1
        end = self.text.index("}", self.at)
        least, comma, most = self.text[self.at + 1 : end].partition(",")
        self.at = end + 1
        return int(least), (int(most) if most else None) if comma else int(least)

    def item(self) -> Fragment:
        mark = self.take()
        if mark == "(":
            fragment = self.choice()
            self.take()
            return fragment
        accepted = self.byte_class() if mark == "[" else {self.literal(mark)}
        if self.fold_case:
            accepted |= {ord(c) for b in accepted for c in (chr(b).lower(), chr(b).upper())}
        start, end = self.state(), self.state()
        self.edges[start].append((frozenset(accepted), end))
        return start, end

    def literal(self, mark: str) -> int:
        if mark != "\\":
            return ord(mark)
        mark = self.take()
        if mark == "x":
            self.at += 2
            return int(self.text[self.at - 2 : self.at], 16)
        return ord(ESCAPES.get(mark, mark))

    def byte_class(self) -> set[int]:
        negated = self.peek() == "^"
        if negated:
            self.take()
        found: set[int] = set()
        while (mark := self.take()) != "]":
            low = high = self.literal(mark)
            if self.peek() == "-" and self.text[self.at + 1] != "]":
                self.take()
                high = self.literal(self.take())
            found |= set(range(low, high + 1))
        return set(range(256)) - found if negated else found


#: Bytes that are walked by one lane, and lanes that step together.
LANE_BYTES = 512
LANES = 8192


@dataclass(frozen=True)
class Automaton:
    """``step[state * 256 + byte]`` is the next state; bit i of ``accepts[state]`` says that a match of pattern i starts here."""

    names: tuple[str, ...]
    step: np.ndarray
    accepts: np.ndarray


def compile_patterns(patterns: Mapping[str, str], fold_case: frozenset[str] = frozenset()) -> Automaton:
    """Compile ``patterns`` (by name) to an automaton that finds where matches of any of them start, reading backwards.

    Those named in ``fold_case`` match ASCII letters in either case.
    """
    builder = _Builder()
    fragments = [builder.pattern(pattern, name in fold_case) for name, pattern in patterns.items()]
    finals = {first: 1 << bit for bit, (first, _) in enumerate(fragments)}
    # Turned round, every pattern reads its matches from their last byte to their first.
    edges, empty = builder.edges, builder.empty
    builder.edges, builder.empty = [[] for _ in edges], [[] for _ in edges]
    for state in range(len(edges)):
        for accepted, following in edges[state]:
            builder.edges[following].append((accepted, state))
        for following in empty[state]:
            builder.empty[following].append(state)
    root = builder.state()
    builder.empty[root] = [last for _, last in fragments]

    closures: dict[int, frozenset[int]] = {}

    def closure(state: int) -> frozenset[int]:
        if state not in closures:
            seen, stack = {state}, [state]
            while stack:
                for following in builder.empty[stack.pop()]:
                    if following not in seen:
                        seen.add(following)
                        stack.append(following)
            # States without byte edges matter only where a pattern ends.
            closures[state] = frozenset(s for s in seen if builder.edges[s] or s in finals)
        return closures[state]

    # Bytes that no pattern tells apart share a column.
    classes = {accepted for edges in builder.edges for accepted, _ in edges}
    signature = {b: tuple(b in accepted for accepted in classes) for b in range(256)}
    column_of = {s: i for i, s in enumerate(dict.fromkeys(signature.values()))}
    columns = np.array([column_of[signature[b]] for b in range(256)])
    sample = [int(np.flatnonzero(columns == c)[0]) for c in range(len(column_of))]

    start = closure(root)
    numbers, subsets, rows = {start: 0}, [start], []
    for subset in subsets:  # grows while it is read
        row = []
        for byte in sample:
            reached = start.union(*(closure(to) for s in subset for accepted, to in builder.edges[s] if byte in accepted))
            if reached not in numbers:
                numbers[reached] = len(subsets)
                subsets.append(reached)
            row.append(numbers[reached])
        rows.append(row)
    table = np.array(rows)
    accepts = np.array([sum({finals[s] for s in subset if s in finals}) for subset in subsets])

    # States stay together while their accepted patterns and the groups that they lead to are the same.
    group = np.unique(accepts, return_inverse=True)[1].ravel()
    while True:
        refined = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)[1].ravel()
        if refined.max() == group.max():
            break
        group = refined
    order = np.unique(group, return_index=True)[1]
    renamed = np.argsort(np.argsort(np.where(group[order] == group[0], -1, order)))  # the start state is 0
    table = renamed[group[table[order]]][np.argsort(renamed)]
    accepts = accepts[order][np.argsort(renamed)]
    return Automaton(tuple(patterns), table[:, columns].astype(np.int32).ravel(), accepts.astype(np.int64))


def _walk(automaton: Automaton, data: np.ndarray, state: int) -> np.ndarray:
    """The state after each byte of ``data``, beginning in ``state``.

    All lanes first walk from the start state, together. Each is then walked
    again from the state that the one before it ends in, until both ways agree.
    That takes a few bytes, and never more than one more step per byte.
    """
    count = -(-len(data) // LANE_BYTES)
    lanes = np.zeros(count * LANE_BYTES, np.int32)
    lanes[: len(data)] = data
    lanes = np.ascontiguousarray(lanes.reshape(count, LANE_BYTES).T)
    at = np.zeros(count, np.int32)
    for offset in range(LANE_BYTES):
        at = automaton.step[at * 256 + lanes[offset]]
        lanes[offset] = at
    states = lanes.T.ravel()[: len(data)]
    step, read, after = memoryview(automaton.step), memoryview(data), memoryview(states)
    for begin in range(0, len(data), LANE_BYTES):
        if begin:
            state = after[begin - 1]
        if state:
            for place in range(begin, len(data)):
                state = step[state * 256 + read[place]]
                if after[place] == state:
                    break
                after[place] = state
    return states


def scan(automaton: Automaton, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``data`` (bytes) at which a match of some pattern starts, ascending, and those patterns' bits there."""
    state, starts, bits = 0, [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    accepting = automaton.accepts > 0
    block = LANE_BYTES * LANES
    for end in range(len(data), 0, -block):
        states = _walk(automaton, np.ascontiguousarray(data[max(0, end - block) : end][::-1]), state)
        state = int(states[-1])
        found = np.flatnonzero(accepting[states])
        starts.append(end - 1 - found)
        bits.append(automaton.accepts[states[found]])
    return np.concatenate(starts)[::-1], np.concatenate(bits)[::-1]
