"""Small helpers for functions that run over Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def as_bytes(column: pa.Array) -> list[bytes]:
    """The column's strings as UTF-8 bytes, null as empty."""
    return [v or b"" for v in column.cast(pa.large_binary()).to_pylist()]


def _differs(column: pa.Array, value: pa.Scalar) -> np.ndarray:
    """Which values of the column are not ``value``; nulls are alike. Left to Arrow, as NumPy drops
    zero bytes at the end of binary values when it compares them."""
    if not value.is_valid:
        return column.is_valid().to_numpy(zero_copy_only=False)
    return pc.fill_null(pc.not_equal(column, value), True).to_numpy(zero_copy_only=False)


def whole_groups(batches: Iterable[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """Re-cuts batches sorted by ``keys`` so that no run of equal keys is split between tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        differs = np.zeros(batch.num_rows, bool)
        for c in map(batch.column, keys):
            differs |= _differs(c, c[-1])
        cut = int(np.flatnonzero(differs)[-1]) + 1 if differs.any() else 0
        joins = bool(held) and all(held[-1].column(k)[-1] == batch.column(k)[0] for k in keys)
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)]).combine_chunks()
            held = [batch.slice(cut)]
        elif joins:
            held.append(batch)
        else:
            if held:
                yield pa.Table.from_batches(held).combine_chunks()
            held = [batch]
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


class Numbering(dict):
    """Numbers keys from 0 in the order they are first looked up."""

    def __missing__(self, key: str | bytes) -> int:
        self[key] = number = len(self)
        return number

    def of(self, keys: list) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, keys), np.int64, len(keys))


def spell_out(ids: np.ndarray, starts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Joins the ids of ``words``: those of word ``w`` lie from ``starts[w]`` to ``starts[w + 1]``."""
    begin = starts[words]
    n = starts[words + 1] - begin
    return ids[np.repeat(begin - (np.cumsum(n) - n), n) + np.arange(n.sum())]
