"""Memory of the Python processes in which tasks run one after another."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa

Work = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def thrifty(work: Work) -> Work:
    """``work`` on batches, giving back what Arrow has set aside after each batch that it makes and at its end.

    Arrow keeps freed memory for later use. Spark goes on using a process for other tasks, which would then find
    most of an executor's memory taken by work that is done.
    """

    @wraps(work)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release = pa.default_memory_pool().release_unused
        for made in work(batches):
            yield made
            del made
            release()
        release()

    return run
