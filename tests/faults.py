"""Inject a failure at a chosen point in a job to simulate a process crash."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tenorlake.storage import Folder
from tenorlake.tables import TableSpec

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopped_before_commit(spec: TableSpec) -> Iterator[None]:
    """Fail the table's commit after its files are written, and assert that the block raises."""
    original_publish = Folder.publish_text

    def failing_publish(folder: Folder, name: str, text: str) -> None:
        if f"/{spec.name}/" in folder.uri():
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        original_publish(folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(Folder, "publish_text", failing_publish)
        yield
