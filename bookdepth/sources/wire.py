"""Wire frames of the book log: ``0x00``, a 4-byte big-endian schema id, a binary record.

The record holds symbol, event_time, last_update_id, bids and asks in that
order, in the Avro binary encoding: longs zig-zag encoded as base-128
varints (low group first), strings as a byte length and UTF-8 bytes, arrays
as blocks of (count, items) ended by a zero count.

Encoding is built from column expressions (hex pieces joined and unhexed),
so it runs in generated JVM code. Books that are already in Arrow form are
encoded there, column by column. Decoding needs a byte-level parser for a
variable-length layout, so it is a small function over Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from bookdepth.schemas import SIDE

SCHEMA_ID = 7
SLICE = 512

SHORT_FRAME, BAD_MAGIC, UNKNOWN_SCHEMA, BAD_BODY = "short_frame", "bad_magic", "unknown_schema", "bad_body"


def _zigzag(x: Column) -> Column:
    return F.shiftleft(x, 1).bitwiseXOR(F.shiftright(x, 63))


def _varint_hex(z: Column) -> Column:
    """Hex of the base-128 varint of a long bit pattern ``z`` (unsigned).

    Values below 128 (string lengths, counts) take the one-byte path.
    """
    return F.when((z >= 0) & (z < 0x80), F.lpad(F.hex(z), 2, "0")).otherwise(_varint_hex_long(z))


def _varint_hex_long(z: Column) -> Column:
    parts = []
    for k in range(10):
        rest = F.shiftrightunsigned(z, 7 * k)
        # A shift by 70 would wrap around; the tenth byte is always the last.
        more = F.shiftrightunsigned(z, 7 * (k + 1)) != 0 if k < 9 else F.lit(False)
        byte = rest.bitwiseAND(F.lit(0x7F)).bitwiseOR(F.when(more, F.lit(0x80)).otherwise(F.lit(0)))
        parts.append(F.when((F.lit(k) == 0) | (rest != 0), F.lpad(F.hex(byte), 2, "0")))
    return F.concat_ws("", *parts)


def _long_hex(x: Column) -> Column:
    return _varint_hex(_zigzag(x.cast("long")))


def _string_hex(s: Column) -> Column:
    return F.concat(_long_hex(F.octet_length(s)), F.hex(s))


def _array_hex(side: Column) -> Column:
    items = F.array_join(F.transform(side, lambda level: F.concat(_string_hex(level["price"]),
                                                                   _string_hex(level["quantity"]))), "")
    return F.when(F.size(side) == 0, F.lit("00")).otherwise(
        F.concat(_long_hex(F.size(side)), items, F.lit("00")))


def frame_value(symbol: Column, event_time: Column, last_update_id: Column, bids: Column, asks: Column,
                schema_id: int = SCHEMA_ID) -> Column:
    """The wire frame of one book event."""
    header = "00" + format(schema_id, "08x")
    return F.unhex(F.concat(F.lit(header), _string_hex(symbol), _long_hex(event_time),
                            _long_hex(last_update_id), _array_hex(bids), _array_hex(asks)))


def frame_key(symbol: Column) -> Column:
    return F.encode(symbol, "UTF-8")


def encode_books(book_log: DataFrame, schema_id: int = SCHEMA_ID) -> DataFrame:
    """Each distinct logged book event as a keyed frame."""
    return (book_log.dropDuplicates(["log_offset"])
            .select("log_offset", frame_key(F.col("symbol")).alias("key"),
                    frame_value(F.col("symbol"), F.col("event_time"), F.col("last_update_id"),
                                F.col("bids"), F.col("asks"), schema_id).alias("value")))


def varint(number: int) -> bytes:
    """A long, zig-zag encoded, as a base-128 varint."""
    rest, out = (number << 1) ^ (number >> 63), bytearray()
    while rest > 0x7F:
        out.append(rest & 0x7F | 0x80)
        rest >>= 7
    return bytes([*out, rest])


def _arrow_longs(numbers: pa.Array) -> pa.Array:
    coded = numbers.dictionary_encode()
    return pa.array([varint(number) for number in coded.dictionary.to_pylist()], pa.binary()).take(coded.indices)


def _arrow_texts(texts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(_arrow_longs(pc.binary_length(texts)), texts.cast(pa.binary()), b"")


def _arrow_side(side: pa.ListArray) -> pa.Array:
    sizes = pc.list_value_length(side)
    prices, quantities = side.flatten().flatten()
    levels = pc.fill_null(pc.binary_join_element_wise(_arrow_texts(prices), _arrow_texts(quantities), b""), b"")
    ends = pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32))
    items = pc.binary_join(pa.ListArray.from_arrays(ends, levels), b"")
    return pc.binary_join_element_wise(_arrow_longs(sizes), items, pc.if_else(pc.greater(sizes, 0), b"\0", b""), b"")


def arrow_frames(books: pa.Table, schema_id: int = SCHEMA_ID) -> pa.Array:
    """What ``frame_value`` makes of each book, for books in Arrow form."""
    column = {name: books[name].combine_chunks() for name in ("symbol", "event_time", "last_update_id", "bids", "asks")}
    return pc.binary_join_element_wise(b"\0" + schema_id.to_bytes(4, "big"), _arrow_texts(column["symbol"]), _arrow_longs(column["event_time"]),
                                       _arrow_longs(column["last_update_id"]), _arrow_side(column["bids"]), _arrow_side(column["asks"]), b"")


# ---------------------------------------------------------------------------
# Decoding
# ---------------------------------------------------------------------------

DECODED = T.StructType([
    T.StructField("reason", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("event_time", T.LongType()),
    T.StructField("last_update_id", T.LongType()),
    T.StructField("bids", SIDE),
    T.StructField("asks", SIDE),
])


class _Truncated(Exception):
    pass


def _read_long(buf: bytes, pos: int) -> tuple[int, int]:
    shift, n = 0, 0
    for i in range(10):
        if pos >= len(buf):
            raise _Truncated
        b = buf[pos]
        pos += 1
        n |= (b & 0x7F) << shift
        if not b & 0x80:
            if n >= 1 << 64:
                raise _Truncated
            return (n >> 1) ^ -(n & 1), pos
        shift += 7
    raise _Truncated


def _read_string(buf: bytes, pos: int) -> tuple[str, int]:
    length, pos = _read_long(buf, pos)
    if length < 0 or pos + length > len(buf):
        raise _Truncated
    try:
        text = buf[pos:pos + length].decode("utf-8")
    except UnicodeDecodeError as exc:
        raise _Truncated from exc
    return text, pos + length


def _read_levels(buf: bytes, pos: int) -> tuple[list[dict], int]:
    levels = []
    while True:
        count, pos = _read_long(buf, pos)
        if count == 0:
            return levels, pos
        if count < 0:
            count = -count
            _, pos = _read_long(buf, pos)
        for _ in range(count):
            price, pos = _read_string(buf, pos)
            quantity, pos = _read_string(buf, pos)
            levels.append({"price": price, "quantity": quantity})


def decode_frame(value: bytes | None, schema_id: int = SCHEMA_ID) -> dict:
    """One frame's record, or the reason it cannot be decoded."""
    if value is None or len(value) < 5:
        return {"reason": SHORT_FRAME}
    if value[0] != 0:
        return {"reason": BAD_MAGIC}
    if int.from_bytes(value[1:5], "big") != schema_id:
        return {"reason": UNKNOWN_SCHEMA}
    try:
        symbol, pos = _read_string(value, 5)
        event_time, pos = _read_long(value, pos)
        last_update_id, pos = _read_long(value, pos)
        bids, pos = _read_levels(value, pos)
        asks, pos = _read_levels(value, pos)
    except _Truncated:
        return {"reason": BAD_BODY}
    return {"reason": None, "symbol": symbol, "event_time": event_time, "last_update_id": last_update_id,
            "bids": bids, "asks": asks}


def decoded_batches(batches: Iterator[pa.RecordBatch], kept: list[str], schema_id: int = SCHEMA_ID) -> Iterator[pa.RecordBatch]:
    """The ``kept`` columns and the decode result of every frame.

    A decoded book takes many times the memory of its frame, so only ``SLICE`` frames are decoded at a time.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE):
            part = batch.slice(start, SLICE)
            rows = [decode_frame(value, schema_id) for value in part.column("value").to_pylist()]
            fields = [pa.array([row.get(field.name) for row in rows], field.type) for field in to_arrow_schema(DECODED)]
            yield pa.RecordBatch.from_arrays([*(part.column(name) for name in kept), *fields], [*kept, *DECODED.names])


def decoded_frames(frames: DataFrame, schema_id: int = SCHEMA_ID, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every frame with its decode result: reason (null when decoded) and the record fields."""
    kept = ["log_offset", "log_partition", *carry]
    read = frames.select(*dict.fromkeys([*kept, "value"]))
    return read.mapInArrow(lambda batches: decoded_batches(batches, kept, schema_id),
                           T.StructType([*(read.schema[name] for name in kept), *DECODED.fields]))


def decode_books(frames: DataFrame, schema_id: int = SCHEMA_ID) -> DataFrame:
    """Book events of the frames that decode; the frame key is ignored."""
    return (decoded_frames(frames, schema_id).where(F.col("reason").isNull())
            .select("log_offset", "symbol", "event_time", "last_update_id", "bids", "asks"))
