"""Fault injection that interrupts a running job to simulate a node failure."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from quietbid.sources.warehouse import Transaction


@contextmanager
def stop_after_writing(table: str) -> Iterator[None]:
    """Inject a failure after the files of ``table`` are written, and assert that the block raises it."""
    original_write = Transaction._write

    def write_then_fail(transaction, name, rows):
        part = original_write(transaction, name, rows)
        if name == table:
            raise InterruptedError("stopped on purpose")
        return part

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(Transaction, "_write", write_then_fail)
        yield
