"""Fault injection: fail a job after a step's files are written but before the step is marked complete."""

from collections.abc import Callable

import pytest

from wardlake.storage.lakehouse import Lakehouse


def run_with_interruptions(job: Callable[[], object], *failure_points: tuple[str, int]):
    """Rerun the job until it completes, injecting one failure after the write of each given (table, step) pair."""
    pending = {(f"{name}_changes", step) for name, step in failure_points}
    original_write_partition = Lakehouse.write_partition

    def write_then_fail(lake, table, step, df):
        original_write_partition(lake, table, step, df)
        if (table.name, step) in pending:
            pending.remove((table.name, step))
            raise RuntimeError("planned stop")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Lakehouse, "write_partition", write_then_fail)
        while pending:
            with pytest.raises(Exception, match="planned stop"):
                job()
    return job()
