"""Groups of equal keys stay whole, on keys made up for the test."""

import pyarrow as pa

from kurikat.llm.batches import whole_groups


def test_groups_stay_whole_for_keys_that_end_in_zero_bytes():
    keys = [b"a\x00", b"a\x00", b"a\x00", b"b\x00", b"b\x00\x00", b"c", b"c", None, None]
    for size in range(1, len(keys) + 1):
        batches = [pa.RecordBatch.from_pydict({"k": pa.array(keys[i : i + size], pa.binary())}) for i in range(0, len(keys), size)]
        tables = [t.column("k").to_pylist() for t in whole_groups(batches, "k")]
        assert [k for t in tables for k in t] == keys
        assert all(tables) and all(a[-1] != b[0] for a, b in zip(tables, tables[1:]))
