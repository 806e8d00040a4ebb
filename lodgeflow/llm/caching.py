"""A bounded table of results that keeps what is used often."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator
from contextlib import contextmanager


# Longer arguments are rare and worked out each time, so a table's bytes are bounded like its entries.
LONGEST_KEPT = 64


class Memo(dict):
    """Results of a pure function by text argument, worked out when first looked up.

    When the table is full it becomes the old generation and a new one begins;
    an entry still in use moves over, the rest goes with the next change.  So at
    most twice ``limit`` entries are held, and lookups of known arguments run at
    the speed of a plain dictionary.
    """

    def __init__(self, function: Callable, limit: int):
        super().__init__()
        self._function, self._limit, self._old = function, limit, {}

    def __missing__(self, key):
        if len(key) > LONGEST_KEPT:
            return self._function(key)
        if len(self) >= self._limit:
            self._old = dict(self)
            self.clear()
        value = self._old.get(key)
        if value is None:
            value = self._function(key)
        self[key] = value
        return value


@contextmanager
def no_cycle_search() -> Iterator[None]:
    """Pause the search for reference cycles, which walks large tables over and over, during work that makes none."""
    searching = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if searching:
            gc.enable()
