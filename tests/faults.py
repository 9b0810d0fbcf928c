"""Fault injection for storage and catalog operations."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

import pytest

from rollwatch.sources.files import FileSystem
from rollwatch.sources.table_names import TableName

RENAME_STEPS = [(FileSystem, "move")]
PUBLISHING_STEPS = [
    *((TableName, method) for method in ("_create", "_relocate", "_rename", "_drop")),
    (FileSystem, "write_bytes"),
    *RENAME_STEPS,
]


@contextmanager
def failing_at(
    fail_index: int,
    methods: Sequence[tuple],
    takes_effect: bool = False,
    for_good: bool = False,
) -> Iterator[None]:
    """Patch ``methods`` to raise on call ``fail_index``, counted from 0 across all of them.

    With ``takes_effect``, the call completes before raising, simulating a lost response. With
    ``for_good``, all later calls fail too, simulating a killed process.
    """
    call_counter = count()

    def inject_fault(method: Callable) -> Callable:
        def wrapper(*args, **kwargs):
            call_index = next(call_counter)
            if call_index < fail_index or call_index > fail_index and not for_good:
                return method(*args, **kwargs)
            if takes_effect:
                method(*args, **kwargs)
            raise ConnectionError("stopped for the test")

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for target, name in methods:
            patch.setattr(target, name, inject_fault(getattr(target, name)))
        yield
