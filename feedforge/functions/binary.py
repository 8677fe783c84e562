"""Column expressions for the two binary wire formats of flat all-string records.

A bare record body is, for each field in schema order, the zig-zag varint of the field's UTF-8
byte length followed by those bytes. A framed record is a zero byte, the schema id as four
big-endian bytes, then the body. Encoding is a Spark expression. Decoding is sequential (each
field's position depends on the one before), so it runs on the executors as a function of whole
Arrow batches, which takes one field of all rows at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedforge.shipping import ship_by_value

ship_by_value(__name__)

# Largest lengths that fit in 1, 2, 3 and 4 varint bytes, after zig-zag doubling.
_VARINT_LIMITS = (1 << 7, 1 << 14, 1 << 21, 1 << 28)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def varint_chars(n) -> Column:
    """The zig-zag varint of a non-negative length as a Latin-1 string (one char per byte)."""
    z = _col(n).cast("long") * 2

    def group(i: int, last: bool) -> Column:
        g = F.shiftright(z, 7 * i).bitwiseAND(127)
        return F.chr(g if last else g.bitwiseOR(128))

    def chars(n_bytes: int) -> Column:
        return F.concat(*[group(i, i == n_bytes - 1) for i in range(n_bytes)])

    return (
        F.when(z < _VARINT_LIMITS[0], F.chr(z))
        .when(z < _VARINT_LIMITS[1], chars(2))
        .when(z < _VARINT_LIMITS[2], chars(3))
        .when(z < _VARINT_LIMITS[3], chars(4))
        .otherwise(chars(5))
    )


def zigzag_varint(n) -> Column:
    """Zig-zag varint bytes of a non-negative integer column (a length)."""
    return F.encode(varint_chars(n), "ISO-8859-1")


def _field_chars(f: Column) -> Column:
    # A field's prefix and bytes, each byte as the Latin-1 char of the same value.
    b = F.encode(f, "UTF-8")
    return F.concat(varint_chars(F.octet_length(b)), F.decode(b, "ISO-8859-1"))


def encode_string(field) -> Column:
    """One field of a body: its length prefix and UTF-8 bytes. NULL for a NULL field."""
    return F.encode(_field_chars(_col(field)), "ISO-8859-1")


def encode_body(fields: Sequence) -> Column:
    """The bare body of a record given its fields in schema order; NULL if any field is NULL.

    The body is assembled as one Latin-1 string (every byte a char of the same value) by a
    single ``transform`` over the field array and encoded once; this keeps the expression small
    enough for wide records, where one concatenation per field would not compile.
    """
    arr = F.array(*[_col(f) for f in fields])
    text_form = F.array_join(F.transform(arr, _field_chars), "")
    return F.when(F.forall(arr, lambda x: x.isNotNull()), F.encode(text_form, "ISO-8859-1"))


def frame_header(schema_id: int) -> bytes:
    """Zero byte and four big-endian schema-id bytes."""
    return b"\x00" + int(schema_id).to_bytes(4, "big", signed=True)


def encode_framed_body(fields: Sequence, schema_id: int) -> Column:
    """Header for ``schema_id`` followed by the bare body of the fields."""
    return F.concat(F.lit(bytearray(frame_header(schema_id))), encode_body(fields))


def constant_body(values: Sequence[str]) -> bytes:
    """The body of a record whose every field is a known constant, computed once."""
    out = bytearray()
    for v in values:
        b = v.encode("utf-8")
        z = len(b) * 2
        while z >= 128:
            out.append((z & 127) | 128)
            z >>= 7
        out.append(z)
        out += b
    return bytes(out)


def frame_schema_id(value) -> Column:
    """Bytes 1 to 4 of a framed value as a signed big-endian INT; NULL under five bytes."""
    v = _col(value)
    unsigned = F.conv(F.hex(F.substring(v, 2, 4)), 16, 10).cast("long")
    signed = F.when(unsigned >= (1 << 31), unsigned - (1 << 32)).otherwise(unsigned)
    return F.when(F.octet_length(v) >= 5, signed.cast("int"))


def _lengths(data: np.ndarray, at: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The zig-zag varints at these positions: their values, the positions after them, and which are whole."""
    at, z = at.copy(), np.zeros(len(at), np.int64)
    more, whole = np.ones(len(at), bool), np.ones(len(at), bool)
    for k in range(5):
        whole &= ~more | (at < ends)
        byte = data[np.minimum(at, len(data) - 1)].astype(np.int64)
        z |= np.where(more, (byte & 127) << (7 * k), 0)
        at += more
        more &= byte >= 128
        if not more.any():
            break
    return (z >> 1) ^ -(z & 1), at, whole & ~more


def _invalid_text(data: np.ndarray, start: int, stop: int) -> bool:
    try:
        str(data[start:stop], "utf-8")
    except UnicodeDecodeError:
        return True
    return False


def decode_bodies(values: pa.Array, n_fields: pa.Array, header: int = 5) -> pa.Array:
    """The strings of each body, as a list, decoded one field at a time for all rows together.

    ``n_fields`` has each row's number of fields. A row is null when its bytes after the header are
    not exactly that many valid length-prefixed UTF-8 strings.
    """
    values = values.cast(pa.large_binary())
    _, offsets, buffer = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset : values.offset + len(values) + 1] if len(values) else np.zeros(1, np.int64)
    data = np.frombuffer(buffer, np.uint8)[offsets[0] : offsets[-1]] if buffer is not None else np.zeros(0, np.uint8)
    at, ends = offsets[:-1] - offsets[0] + header, offsets[1:] - offsets[0]
    n = n_fields.cast(pa.int64()).fill_null(-1).to_numpy(zero_copy_only=False)
    good = values.is_valid().to_numpy(zero_copy_only=False) & (n >= 0) & (at <= ends)
    most = int(n[good].max(initial=0))
    starts, stops = np.zeros((2, len(values), most), np.int64)
    for field in range(most):
        rows = np.flatnonzero(good & (n > field))
        length, start, whole = _lengths(data, at[rows], ends[rows])
        good[rows] = whole & (length >= 0) & (start + length <= ends[rows])
        starts[rows, field], stops[rows, field] = start, start + length
        at[rows] = start + length
    good &= at == ends

    real = good[:, None] & (np.arange(most) < n[:, None])
    beyond_ascii = np.append(0, np.cumsum(data >= 128))
    for row, field in np.argwhere(real & (beyond_ascii[stops * real] > beyond_ascii[starts * real])):
        if _invalid_text(data, starts[row, field], stops[row, field]):
            good[row] = False
    real &= good[:, None]

    # A length always lies between two texts, so no two edges fall together but those of empty texts.
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts[real]] += 1
    edges[stops[real]] -= 1
    text = data[np.cumsum(edges[:-1], dtype=np.int8) == 1]
    places = np.append(0, np.cumsum((stops - starts)[real])).astype(np.int32)
    strings = pa.Array.from_buffers(pa.string(), len(places) - 1, [None, pa.py_buffer(places), pa.py_buffer(text)])
    lists = np.append(0, np.cumsum(np.where(good, n, 0))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(lists), strings, mask=pa.array(~good))


@F.arrow_udf(T.ArrayType(T.StringType()))
def decode_framed_bodies(values: pa.Array, n_fields: pa.Array) -> pa.Array:
    """The fields of framed records, after their five header bytes."""
    return decode_bodies(values, n_fields)
