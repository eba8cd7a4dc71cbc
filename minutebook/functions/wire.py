"""Vectorized protobuf wire format encoding and decoding for Arrow columns.

Spark's ``from_protobuf`` is a separate package and fails on timestamps outside its supported range,
while a protobuf runtime needs Python calls for every field of every row. This module parses all messages
in a batch one field at a time, so Python runs once per field position instead of once per row. The
last few messages are finished individually, so a straggler with many fields can't stall its batch.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

VARINT, FIXED64, DELIMITED, GROUP_START, GROUP_END, FIXED32 = range(6)
_MAX_VARINT_BYTES = 10
_VARINT_PATTERN = re.compile(rb"[\x80-\xff]{0,9}.", re.DOTALL)
_MAX_GROUP_DEPTH = 100
# Below this many messages, a vectorized step is slower than a Python loop over the messages.
MIN_VECTORIZED_MESSAGES = 32


@dataclass(frozen=True)
class Messages:
    """A column of messages parsed into fields. The field arrays have one element per field, in wire order."""

    data: np.ndarray
    broken: np.ndarray  # per-payload malformed flag, shared with nested messages
    absent: np.ndarray  # per-message null mask
    payload: np.ndarray
    owner: (
        np.ndarray
    )  # index of the field's parent message, or -1 if a later oneof member overrides the field
    tag: np.ndarray
    value: np.ndarray  # varint value, or the length of a length-delimited field
    end: np.ndarray

    @staticmethod
    def read(payloads: pa.Array) -> Messages:
        """Parse a binary column into fields. Null payloads are marked as malformed."""
        payloads = payloads.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = payloads.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(payloads) + 1, payloads.offset * 8
        )
        # Pad the buffer so a truncated tag and value can be read safely before the bounds check.
        data = np.concatenate(
            [
                np.frombuffer(data_buffer or b"", np.uint8),
                np.zeros(2 * _MAX_VARINT_BYTES, np.uint8),
            ]
        )
        absent = payloads.is_null().to_numpy(zero_copy_only=False)
        malformed, (row, *fields) = _split(data, offsets[:-1], offsets[1:])
        return Messages(data, absent | malformed, absent, row, row, *fields)

    def integer(self, number: int, dtype: type = np.int64) -> pa.Array:
        """Return the last varint value of field ``number`` in each message, or null if missing."""
        return pa.array(self.value.astype(dtype)).take(
            self._last(self._find(number, VARINT))
        )

    def double(self, number: int) -> pa.Array:
        """Return the last double value of field ``number`` in each message, or null if missing."""
        matches = self._only(self._find(number, FIXED64))
        values = self.data[matches.end[:, None] + np.arange(-8, 0)].ravel().view("<f8")
        return pa.array(values).take(matches._last())

    def binary(self, number: int, utf8: bool = False) -> pa.Array:
        """Return the last bytes value of field ``number`` in each message, or null if missing.

        If ``utf8`` is set, return strings and mark payloads with invalid UTF-8 as malformed.
        """
        matches = self._only(self._find(number, DELIMITED))
        values = _copy_byte_ranges(self.data, matches.end - matches.value, matches.end)
        if utf8:
            invalid = _find_invalid_utf8(values)
            self.broken[matches.payload[invalid]] = True
            values = pc.if_else(invalid, b"", values).view(pa.string())
        return values.take(matches._last())

    def message(self, number: int) -> Messages:
        """Parse the embedded message in field ``number``, merging multiple occurrences."""
        matches = self._only(self._find(number, DELIMITED))
        return matches._open(
            matches.owner, matches._last().is_null().to_numpy(zero_copy_only=False)
        )

    def repeated(self, number: int) -> tuple[np.ndarray, Messages]:
        """Parse repeated message field ``number`` and return the parent indices and the parsed messages."""
        matches = self._only(self._find(number, DELIMITED))
        return matches.owner, matches._open(
            np.arange(len(matches.tag)), np.zeros(len(matches.tag), bool)
        )

    def one_of(self, wire_types: dict[int, int]) -> Messages:
        """Treat the given field numbers as a ``oneof``, where setting one member clears the others."""
        members = self._only(
            np.isin(
                self.tag,
                [number << 3 | wire_type for number, wire_type in wire_types.items()],
            )
        )
        run_ids = np.cumsum(np.diff(members.tag, prepend=0) != 0)
        last_run_ids = np.zeros(len(self.absent) + 1, np.int64)
        np.maximum.at(last_run_ids, members.owner, run_ids)
        return replace(
            members,
            owner=np.where(run_ids == last_run_ids[members.owner], members.owner, -1),
        )

    def _find(self, number: int, wire_type: int) -> np.ndarray:
        return np.flatnonzero(self.tag == (number << 3 | wire_type))

    def _only(self, selection: np.ndarray) -> Messages:
        fields = (self.payload, self.owner, self.tag, self.value, self.end)
        return Messages(
            self.data,
            self.broken,
            self.absent,
            *(column[selection] for column in fields),
        )

    def _last(self, indices: np.ndarray | None = None) -> pa.Array:
        indices = np.arange(len(self.tag)) if indices is None else indices
        last_indices = np.full(
            len(self.absent) + 1, -1
        )  # the extra slot collects overridden fields (owner -1)
        np.maximum.at(last_indices, self.owner[indices], indices)
        return pa.array(last_indices[:-1], mask=last_indices[:-1] < 0)

    def _open(self, owner: np.ndarray, absent: np.ndarray) -> Messages:
        malformed, (row, *fields) = _split(self.data, self.end - self.value, self.end)
        self.broken[self.payload[malformed]] = True
        return Messages(
            self.data, self.broken, absent, self.payload[row], owner[row], *fields
        )


def _split(
    data: np.ndarray, begin: np.ndarray, limit: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Parse byte ranges into fields.

    Return a mask of malformed ranges and (row, tag, value, end) for each field in the valid ranges.
    """
    row = np.flatnonzero(begin < limit)
    position, field_chunks = begin[row], []
    while len(row) >= MIN_VECTORIZED_MESSAGES:
        field_chunks.append(_read_fields(data, row, position, limit[row]))
        _, _, _, end, is_valid = field_chunks[-1]
        has_more = (is_valid == 1) & (end < limit[row])
        row, position = row[has_more], end[has_more]
    remaining = [
        (i, start)
        for i, pos in zip(row, position, strict=True)
        for start in _iter_field_offsets(data.data, pos, limit[i])
    ]
    row, position = np.array(remaining, np.int64).reshape(-1, 2).T
    fields = np.concatenate(
        [*field_chunks, _read_fields(data, row, position, limit[row])], axis=1
    )
    fields = fields.take(np.argsort(fields[0], kind="stable"), axis=1)
    row, tag, _, _, is_valid = fields

    # Groups are a deprecated way to nest fields. They are skipped, but their start and end field numbers must match.
    depth_delta = (tag & 7 == GROUP_START).astype(np.int64) - (tag & 7 == GROUP_END)
    unclosed = np.bincount(row, depth_delta, len(begin)).astype(np.int64)
    depth = np.cumsum(depth_delta) - (np.cumsum(unclosed) - unclosed)[row]
    level = depth + (depth_delta < 0)
    malformed = unclosed != 0
    malformed[row[(is_valid == 0) | (depth < 0) | (level > _MAX_GROUP_DEPTH)]] = True
    group_markers = np.flatnonzero(
        np.isin(tag & 7, (GROUP_START, GROUP_END)) & ~malformed[row]
    )
    group_starts, group_ends = (
        group_markers[np.lexsort((level[group_markers], row[group_markers]))]
        .reshape(-1, 2)
        .T
    )
    malformed[row[group_starts][tag[group_starts] >> 3 != tag[group_ends] >> 3]] = True

    return malformed, fields[:4].compress((level == 0) & ~malformed[row], axis=1)


def _read_fields(
    data: np.ndarray, row: np.ndarray, position: np.ndarray, limit: np.ndarray
) -> np.ndarray:
    """Read the field at each position and return (row, tag, value, end, is_valid)."""
    tag, tag_end = _read_varints(data, position)
    wire_type = tag & 7
    # Always read a second varint. The wire type determines whether it is a value, a length or unused.
    value, varint_end = _read_varints(data, np.minimum(tag_end, limit))
    end = np.choose(
        wire_type,
        [
            varint_end,
            tag_end + 8,
            varint_end + value,
            tag_end,
            tag_end,
            tag_end + 4,
            -1,
            -1,
        ],
    )
    has_valid_number = (tag >= 8) & (tag < 2**32)
    in_bounds = (
        (tag_end <= end) & (end <= limit) & ((wire_type != DELIMITED) | (value >= 0))
    )
    return np.stack([row, tag, value, end, has_valid_number & in_bounds])


def _iter_field_offsets(data: memoryview, position: int, limit: int) -> Iterator[int]:
    """Yield the start offset of each field in one message.

    Fields aren't validated here, so offsets after a malformed field are meaningless.
    """
    position, limit = int(position), int(limit)
    while position < limit:
        yield position
        wire_type = data[position] & 7
        position = _VARINT_PATTERN.match(data, position).end()
        if wire_type in (VARINT, DELIMITED):
            varint_match = _VARINT_PATTERN.match(data, position)
            position = varint_match.end()
            if wire_type == DELIMITED:
                position += (
                    sum(
                        (byte & 0x7F) << 7 * i for i, byte in enumerate(varint_match[0])
                    )
                    % 2**64
                )
        position += 8 * (wire_type == FIXED64) + 4 * (wire_type == FIXED32)


def _read_varints(
    data: np.ndarray, position: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the value and end offset of the varint at each position. Overlong varints end at ``len(data)``."""
    first_byte = data[position]
    value = (first_byte & 0x7F).astype(np.int64)
    end = position + 1
    active = np.flatnonzero(first_byte >= 0x80)
    for shift in range(7, 7 * _MAX_VARINT_BYTES, 7):
        if not len(active):
            break
        byte = data[end[active]]
        value[active] |= (byte & 0x7F).astype(np.int64) << shift
        end[active] += 1
        active = active[byte >= 0x80]
    end[active] = len(data)
    return value, end


def _copy_byte_ranges(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.Array:
    """Copy sorted, disjoint ranges of ``data`` by viewing ranges and gaps as one array and skipping the gaps."""
    offsets = np.append(np.column_stack([begin, end]).ravel(), len(data))
    view = pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
    return view.take(np.arange(0, len(view), 2)).cast(pa.binary())


def _find_invalid_utf8(values: pa.Array) -> np.ndarray:
    """Return a mask of invalid UTF-8 values. Uses bisection, as they are rare and Arrow only validates whole arrays."""
    try:
        values.cast(pa.string())
    except pa.ArrowInvalid:
        mid = len(values) // 2
        return (
            np.append(
                _find_invalid_utf8(values[:mid]), _find_invalid_utf8(values[mid:])
            )
            if mid
            else np.ones(1, bool)
        )
    return np.zeros(len(values), bool)


def encode_integer_field(number: int, values: pa.Array) -> pa.Array:
    """Encode integers or booleans as field ``number``, preserving nulls."""
    return _encode_tagged_field(number, VARINT, _write_varints(values))


def encode_double_field(number: int, values: pa.Array) -> pa.Array:
    """Encode doubles as field ``number``, preserving nulls."""
    return _encode_tagged_field(
        number, FIXED64, values.view(pa.binary(8)).cast(pa.binary())
    )


def encode_delimited_field(number: int, values: pa.Array) -> pa.Array:
    """Encode strings, bytes or serialized messages as field ``number``, preserving nulls."""
    return _encode_tagged_field(
        number,
        DELIMITED,
        _write_varints(pc.binary_length(values)),
        values.cast(pa.binary()),
    )


def encode_message(source: pa.Array, *fields: pa.Array) -> pa.Array:
    """Concatenate the non-null encoded ``fields`` into one message per row, or null where ``source`` is null."""
    messages = pc.binary_join_element_wise(*fields, b"", null_handling="replace")
    return pc.if_else(source.is_valid(), messages, None)


def _encode_tagged_field(number: int, wire_type: int, *content: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(
        _write_varints(pa.array([number << 3 | wire_type]))[0], *content, b""
    )


def _write_varints(values: pa.Array) -> pa.Array:
    numbers = values.drop_null().cast(pa.int64()).to_numpy().view(np.uint64)
    shifts = np.arange(0, int(numbers.max(initial=1)).bit_length(), 7, dtype=np.uint64)
    shifted = numbers[:, None] >> shifts
    continuation_bits = shifted >= 0x80
    varint_bytes = (shifted & 0x7F).astype(np.uint8) | continuation_bits.astype(
        np.uint8
    ) << 7
    begin = np.arange(len(numbers)) * len(shifts)
    encoded = _copy_byte_ranges(
        varint_bytes.ravel(), begin, begin + continuation_bits.sum(axis=1) + 1
    )
    return pc.replace_with_mask(
        pa.nulls(len(values), pa.binary()), values.is_valid(), encoded
    )
