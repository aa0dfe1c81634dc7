"""Stops a job at the worst moment: after a write has finished, before the job has taken note of it."""

import itertools

import pytest

from funnelwright.storage.tables import StoredTable


class Stopped(Exception):
    """Stands in for the loss of the whole application."""


def crash_after_write(
    monkeypatch: pytest.MonkeyPatch, table_name: str, occurrence: int
) -> None:
    write = StoredTable._write
    writes = itertools.count(1)

    def write_then_stop(table, *arguments):
        finished = write(table, *arguments)
        if table.path.endswith(table_name) and next(writes) == occurrence:
            raise Stopped("stopped for the test")
        return finished

    monkeypatch.setattr(StoredTable, "_write", write_then_stop)
