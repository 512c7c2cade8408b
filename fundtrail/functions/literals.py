"""Format Python values as Spark SQL literals."""

from __future__ import annotations

from collections.abc import Iterable, Mapping


def string(value: str) -> str:
    """Quote and escape a string. Also escapes ``$``, or Spark would substitute ``${name}`` before parsing."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def double(value: float) -> str:
    """Format a finite value as a double literal. Without the ``D`` suffix, Spark would parse it as a decimal."""
    return f"{float(value)!r}D"


def int_array(values: Iterable[int]) -> str:
    return f"CAST(array({', '.join(map(str, values))}) AS ARRAY<BIGINT>)"


def int_map(values: Mapping[int, int]) -> str:
    return f"map_from_arrays({int_array(values)}, {int_array(values.values())})"


def zeros(length: int) -> str:
    return f"array_repeat(0D, {length})"
