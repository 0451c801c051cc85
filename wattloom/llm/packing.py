"""Serialize integer columns into one compressed binary value, so a shuffle moves a few bytes per entry, not a row."""

import struct

import numpy as np
import pyarrow as pa

_HEADER_FORMAT = "<QB"


def pack(*columns: np.ndarray) -> bytes:
    """Compress equal-length columns. Values are split into byte planes, in which sorted data forms long runs."""
    uint64_columns = [np.ascontiguousarray(column, "<u8") for column in columns]
    widths = [
        (int(column.max(initial=0)).bit_length() + 7) // 8 for column in uint64_columns
    ]
    planes = [
        column.view(np.uint8)[byte::8]
        for column, width in zip(uint64_columns, widths)
        for byte in range(width)
    ]
    body = pa.compress(np.array(planes, np.uint8).ravel(), "zstd", asbytes=True)
    return (
        struct.pack(_HEADER_FORMAT, len(uint64_columns[0]), len(uint64_columns))
        + bytes(widths)
        + body
    )


def unpack(packed: bytes) -> list[np.ndarray]:
    """Decompress packed columns as ``int64``. Unsigned values keep their bit pattern."""
    num_rows, num_columns = struct.unpack_from(_HEADER_FORMAT, packed)
    payload = memoryview(packed)[struct.calcsize(_HEADER_FORMAT) :]
    widths = list(payload[:num_columns])
    body = np.frombuffer(
        pa.decompress(payload[num_columns:], num_rows * sum(widths), "zstd"), np.uint8
    )
    planes = iter(body.reshape(sum(widths), num_rows))
    columns = [np.zeros(num_rows, "<i8") for _ in widths]
    for column, width in zip(columns, widths):
        for byte in range(width):
            column.view(np.uint8)[byte::8] = next(planes)
    return columns
