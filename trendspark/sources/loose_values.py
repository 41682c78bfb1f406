"""Type coercion for columns from dynamically typed stores such as SQLite."""

from __future__ import annotations

import re
from collections.abc import Sequence
from contextlib import suppress
from decimal import Decimal
from types import NoneType

import pyarrow as pa

from trendspark.errors import LossyCastError

# Text is passed as raw bytes so that a decoding error affects only that value.
Value = bytes | int | float | None

_NUMBER = re.compile(rb"\s*[+-]?\d+(\.\d*)?([eE][+-]?\d{1,3})?\s*")


def coerce_column(
    values: Sequence[Value], dtype: pa.DataType, column_label: str, lenient: bool
) -> pa.Array:
    """Losslessly cast values to strings or integers. For example, ``"12"`` and ``12.0`` both cast to 12.

    A value that cannot be cast raises an error that includes ``column_label``, or becomes null if ``lenient``.
    """
    is_string = pa.types.is_string(dtype)
    if set(map(type, values)) <= {bytes if is_string else int, NoneType}:
        with suppress(pa.ArrowInvalid, OverflowError):
            return pa.array(values, dtype)
    converted = [
        _coerce_string(value) if is_string else _coerce_integer(value, dtype.bit_width)
        for value in values
    ]
    for value, result in zip(values, converted):
        if result is None and value is not None and not lenient:
            raise LossyCastError(
                f"{column_label} holds {value!r:.80}, which is no {dtype}"
            )
    return pa.array(converted, dtype)


def _coerce_string(value: Value) -> str | None:
    if not isinstance(value, bytes):
        return None if value is None else str(value)
    try:
        return value.decode()
    except UnicodeDecodeError:
        return None


def _coerce_integer(value: Value, bits: int) -> int | None:
    if value is None or isinstance(value, bytes) and not _NUMBER.fullmatch(value):
        return None
    number = Decimal(value.decode()) if isinstance(value, bytes) else value
    limit = 2 ** (bits - 1)
    return int(number) if -limit <= number < limit and number == int(number) else None
