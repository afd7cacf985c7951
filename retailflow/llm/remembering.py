"""What a Python worker remembers from task to task.

Workers outlive the tasks of a job. Keeping one store at a time bounds their memory
when jobs of different kinds follow each other.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

_store: dict[Hashable, Any] = {}


def remembered(name: Hashable, build: Callable[[], Any]) -> Any:
    """The worker's store of this name; a new one replaces any other."""
    if name not in _store:
        forget()
        _store[name] = build()
    return _store[name]


def forget() -> None:
    """Drop the store, for tasks that need none."""
    _store.clear()
