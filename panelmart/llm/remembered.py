"""Work on distinct byte strings, done once per worker."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelmart.llm.text_bytes import text_bytes

Encode = Callable[[pa.LargeBinaryArray], tuple[pa.LargeBinaryArray, ...]]


class Remembered:
    """Results of ``encode`` for the pieces seen so far: ``results[i][k]`` is the i-th result for ``pieces[k]``."""

    def __init__(self, encode: Encode, most: int = 32 << 20, at_once: int = 50_000) -> None:
        """``encode`` gets ``at_once`` pieces at most; once more than ``most`` bytes are in memory it starts afresh."""
        self.encode, self.most, self.at_once = encode, most, at_once
        self.pieces, self.results = pa.array([], pa.large_binary()), []

    def look_up(self, pieces: pa.LargeBinaryArray) -> np.ndarray:
        """Places of these distinct pieces in ``pieces``; new ones are encoded first."""
        if sum(column.nbytes for column in (self.pieces, *self.results)) > self.most:
            self.pieces, self.results = pa.array([], pa.large_binary()), []
        places = pc.index_in(pieces, value_set=self.pieces)
        unknown = pc.is_null(places)
        new = pieces.filter(unknown)
        if not len(new) and self.results:
            return np.asarray(places)
        chunks = [self.encode(new.slice(at, self.at_once)) for at in range(0, max(len(new), 1), self.at_once)]
        known = self.results or [[]] * len(chunks[0])
        self.results = [
            pa.concat_arrays([*([old] if len(old) else []), *parts]) for old, parts in zip(known, zip(*chunks))
        ]
        found = np.array(pc.fill_null(places, 0))
        found[np.asarray(unknown)] = np.arange(len(new)) + len(self.pieces)
        self.pieces = pa.concat_arrays([self.pieces, new])
        return found

    def joined(self, pieces: pa.LargeBinaryArray, first_piece: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each result: those of all pieces side by side, and the offsets of the texts that begin at ``first_piece``."""
        distinct = pieces.dictionary_encode()
        places = pa.array(self.look_up(distinct.dictionary)[np.asarray(distinct.indices)])
        out = []
        for values in self.results:
            data, ends = text_bytes(values.take(places))
            out.append((data, ends[first_piece]))
        return out
