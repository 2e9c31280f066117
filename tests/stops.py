"""Fault injection that interrupts a job once all its data is written, just before or after it publishes a commit."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from paxwatch.storage import paths


@contextmanager
def stopped_at_commit(
    after_publishing: bool = False, spared: int = 0
) -> Iterator[None]:
    """Let ``spared`` commits succeed, inject a failure at the next one and assert that the enclosed job raises it."""
    original_publish = paths.publish_text
    allowed_commits = iter(range(spared))

    def publish_with_failure(*args) -> None:
        should_succeed = next(allowed_commits, None) is not None
        if should_succeed or after_publishing:
            original_publish(*args)
        if not should_succeed:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(paths, "publish_text", publish_with_failure)
        yield
