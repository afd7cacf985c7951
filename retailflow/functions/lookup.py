"""Word lookup in a dictionary that is part of the plan."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from typing import Any
from zlib import crc32

from pyspark.sql import Column
from pyspark.sql import functions as F


def word_lookup(entries: Mapping[str, Any], value_type: str) -> Callable[[Column], Column]:
    """A function that turns a word into its entry, NULL for a word without one.

    Spark searches a map entry by entry. The entries are therefore dealt by a
    hash of the word to as many small maps as there are entries, so a lookup
    costs the same however large the dictionary is. ``value_type`` is the
    entries' SQL type.
    """
    count = max(1, len(entries))
    maps: list[dict[str, Any]] = [{} for _ in range(count)]
    for word, entry in entries.items():
        maps[crc32(word.encode()) % count][word] = entry
    # One JSON literal, folded to a constant when the plan is optimized.
    table = F.from_json(F.lit(json.dumps(maps, ensure_ascii=False)), f"array<map<string,{value_type}>>")
    return lambda word: F.try_element_at(F.get(table, (F.crc32(word.cast("binary")) % count).cast("int")), word)
