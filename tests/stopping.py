"""Fault injection for jobs, just before or after a fully written output is published."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from geneweft.sources import files


@contextmanager
def _inject_publish_failure(name: str, after_publishing: bool):
    real_move = files.move

    def failing_move(spark, source, destination):
        should_fail = name in destination.rsplit("/", 1)[-1]
        if after_publishing or not should_fail:
            real_move(spark, source, destination)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with patch.object(files, "move", failing_move), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def fail_before_publish(name: str):
    """Inject and expect a failure before publishing a directory whose name contains ``name``."""
    return _inject_publish_failure(name, after_publishing=False)


def fail_after_publish(name: str):
    """Like ``fail_before_publish``, but after publishing and before a stream commits the batch."""
    return _inject_publish_failure(name, after_publishing=True)
