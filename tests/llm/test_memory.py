"""Memory that tasks leave to those after them in the same process."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc

from credscore.llm.memory import thrifty


def resident_mb() -> float:
    return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6


def test_finished_work_leaves_no_memory_taken():
    text = pa.array([" ".join(["word"] * 400_000)] * 20)  # made up for the test

    @thrifty
    def split(batches):
        for batch in batches:
            parts = [pc.split_pattern(batch.column(0).slice(i, 1), " ") for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([pc.list_value_length(pa.chunked_array(parts).combine_chunks())], ["words"])

    batch = pa.RecordBatch.from_arrays([text], ["text"])
    before = resident_mb()
    for _ in range(3):
        assert [b.column(0).to_pylist() for b in split(iter([batch]))] == [[400_000] * 20]
    assert resident_mb() - before < 15
