"""Fault injection that simulates a process crash at a specific table write."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from debtlens.sources.results import ResultTable


@contextmanager
def stopped_at(
    table: str, label: str | None = None, after: bool = False
) -> Iterator[None]:
    """Inject a failure just before (or `after`) a commit to `table` and assert the block raises."""
    original_commit = ResultTable._commit

    def failing_commit(self, df, kind, commit_label, *args):
        should_fail = self.path.endswith(f"/{table}") and label in (None, commit_label)
        if after or not should_fail:
            original_commit(self, df, kind, commit_label, *args)
        if should_fail:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ResultTable, "_commit", failing_commit)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
