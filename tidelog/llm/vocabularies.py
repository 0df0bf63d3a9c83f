"""Resolve vocabulary file paths and cache the encodings of frequent words."""

import os
from collections.abc import Callable, Hashable, Sized
from itertools import islice
from pathlib import Path
from typing import Any
from weakref import WeakValueDictionary

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path to `name` in `folder`, which defaults to `$TOKENIZER_DIR`."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}")
    return str(Path(folder, name))


class Memo(dict):
    """A bounded memoization cache for short keys. A hit costs one dict lookup and no function call.

    When full, it keeps only the oldest half of its entries, which tends to include the frequent
    keys. Workers are reused across jobs, so creating a cache clears any that an earlier job left
    for the same function.
    """

    _latest: WeakValueDictionary[str, "Memo"] = WeakValueDictionary()

    def __init__(
        self, function: Callable[[Any], Any], capacity: int, longest_key: int = 64
    ):
        super().__init__()
        self._function = function
        self._capacity = capacity
        self._longest_key = longest_key
        self._latest.get(function.__qualname__, {}).clear()
        self._latest[function.__qualname__] = self

    def __missing__(self, key: Hashable | Sized) -> Any:
        value = self._function(key)
        if len(key) <= self._longest_key:
            if len(self) >= self._capacity:
                oldest_entries = dict(islice(self.items(), self._capacity // 2))
                self.clear()
                self.update(oldest_entries)
            self[key] = value
        return value
