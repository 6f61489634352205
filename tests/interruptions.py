"""Fault injection: fail a job after its data is written but before it is committed."""

import contextlib

import pytest

from tracktill.sources.files import Folder


@contextlib.contextmanager
def stopped_before_commit(table: str, version: int):
    """Inject a failure just before ``table`` commits ``version`` and assert that the job raises."""
    original_create = Folder.create

    def create_or_fail(folder: Folder, name: str, text: str) -> None:
        if folder.address.endswith(f"/{table}") and name == f"_commits/{version}.json":
            raise OSError("stopped on purpose")
        original_create(folder, name, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "create", create_or_fail)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
