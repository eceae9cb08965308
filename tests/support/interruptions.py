"""Fault injection for interrupting a job at a table commit."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from cointrail.sources.files import SharedPath


@contextmanager
def stopped_at_commit(number: int, after: bool = False) -> Iterator[None]:
    """Inject a failure at the `number`th table commit and assert that the block raises it.

    The failure occurs just before the commit, or just after it if `after` is true.
    """
    original_publish = SharedPath.publish_text
    commits = []

    def publish_or_fail(path: SharedPath, text: str) -> None:
        commits.append(path)
        if len(commits) < number or after:
            original_publish(path, text)
        if len(commits) == number:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(SharedPath, "publish_text", publish_or_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
