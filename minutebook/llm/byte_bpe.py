"""Byte-level BPE tokenizer backed by sentencepiece, built from a vocabulary of ranked byte strings.

sentencepiece merges the adjacent pair whose result has the highest score, leftmost first, which matches rank-based BPE.
The vocabulary is therefore serialised as a sentencepiece model: each byte maps to one character, each token maps to a
piece scored by its negative rank, and normalisation is disabled. No training is required.
"""

from __future__ import annotations

import base64
import codecs
import struct
from collections.abc import Iterator, Mapping
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from minutebook.llm.arrays import to_byte_buffer, build_list_array
from minutebook.llm.batches import iter_slices
from minutebook.llm.frames import to_valid_text

# GPT-2 pre-tokenization: contractions; words, numbers and symbols with an optional leading space; and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Hexadecimal code points of the letters and numbers added after Unicode 16.
_ADDED_LETTERS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD
    323B0-33479 3D000-3FC3F
"""
_ADDED_NUMBERS = "11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6"
_ADDED_CHARS_PATTERN = "[{}]".format(
    regex.sub(
        r"\s*(\w+)\s*",
        lambda match: chr(int(match[1], 16)),
        _ADDED_LETTERS + _ADDED_NUMBERS,
    )
)
_UNASSIGNED = "\uffff"

# Byte b maps to U+0100 + b. None of these characters has a special meaning in sentencepiece.
_BYTE_ALPHABET = "".join(chr(0x100 + byte) for byte in range(256))
# Piece type and model type enum values from the sentencepiece model format.
_NORMAL, _UNKNOWN, _CONTROL, _BPE = 1, 2, 3, 2

_PRE_TOKEN_CACHE_SIZE = 1 << 18
_DECODE_BATCH_ROWS = 256


class ByteBpe:
    """Tokenizer that uses ``ranks`` as token ids and encodes each ``pattern`` match separately, with no special tokens.

    As in tiktoken, the pattern's letter and number classes follow Unicode 16; later additions count as unassigned.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs all 256 single bytes")
        if regex.compile(pattern).groups:
            raise ValueError("the split pattern may not have capturing groups")
        self.model = serialise_model(ranks)
        self.pattern = pattern
        piece_ranks = {
            _token_to_piece(token): rank for token, rank in ranks.items() if token
        }
        merged_ids = _processor(self.model).encode(list(piece_ranks), num_threads=1)
        # A pre-token found in the vocabulary encodes to that token, even if no merge sequence produces it.
        self._unmergeable = {
            piece: [rank]
            for (piece, rank), ids in zip(piece_ranks.items(), merged_ids)
            if ids != [rank]
        }

    @staticmethod
    def from_rank_file(path: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Load a tokenizer from a local file with a base64 token and its rank per line. Only the driver reads it."""
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return ByteBpe(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def tokenize(
        self,
        docs: DataFrame,
        text_column: str = "text",
        packed: bool = False,
        decode: bool = False,
    ) -> DataFrame:
        """Replace the text column with ``token_ids`` and ``n_tokens``, without truncation or a shuffle.

        Null and empty texts produce no tokens. ``packed`` returns the ids as one binary value of little-endian 32-bit
        integers, the layout that training loaders memory-map. ``decode`` adds the decoded bytes as a ``decoded``
        column in the same pass.
        """
        output_types = {
            "token_ids": "binary" if packed else "array<int>",
            "n_tokens": "long",
        }
        output_types |= {"decoded": "binary"} if decode else {}
        # Pass the other columns through as a single struct, with the text replaced by a placeholder.
        passthrough = F.struct("*").withField(f"`{text_column}`", F.lit(False))
        input_df = docs.select(
            passthrough.alias("row"), to_valid_text(text_column).alias("text")
        )

        def tokenize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoder = _Encoder(self.model, self.pattern, self._unmergeable)
            token_bytes = _load_token_bytes(self.model) if decode else None
            # The output is several times larger than the input text, so yield per slice rather than per batch.
            for rows in (
                batch[row_slice]
                for batch in batches
                for row_slice in iter_slices(batch["text"])
            ):
                packed_ids = encoder.encode(rows["text"])
                data, offsets = to_byte_buffer(packed_ids)
                token_counts = np.diff(offsets) // 4
                ids = build_list_array(data.view("<i4"), token_counts)
                results = [
                    packed_ids if packed else ids,
                    token_counts,
                    *([_decode(ids, token_bytes)] if decode else []),
                ]
                yield pa.record_batch(
                    {
                        "row": rows["row"],
                        "new": pa.StructArray.from_arrays(results, list(output_types)),
                    }
                )

        output_schema = StructType.fromDDL(
            ", ".join(f"{name} {data_type}" for name, data_type in output_types.items())
        )
        tokenized_df = input_df.mapInArrow(
            tokenize_batches,
            StructType([input_df.schema["row"]]).add("new", output_schema),
        )
        passthrough_columns = (
            F.col("row")[name].alias(name)
            for name in docs.drop(text_column, *output_types).columns
        )
        return tokenized_df.select(*passthrough_columns, "new.*")

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Return null if the list is null or contains an out-of-vocabulary id."""

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            token_bytes = _load_token_bytes(self.model)
            for batch in batches:
                chunks = (
                    batch[start : start + _DECODE_BATCH_ROWS]
                    for start in range(0, len(batch), _DECODE_BATCH_ROWS)
                )
                yield pa.concat_arrays(
                    [_decode(chunk, token_bytes) for chunk in chunks]
                )

        return F.arrow_udf(decode_batches, "binary")(ids)


def serialise_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialise a sentencepiece BPE model with ``ranks`` as piece ids, followed by the required unknown piece."""
    tokens_by_rank = {rank: token for token, rank in ranks.items() if token}
    unk_id = max(tokens_by_rank) + 1
    pieces = [
        (
            _encode_piece(_token_to_piece(tokens_by_rank[rank]), -rank, _NORMAL)
            if rank in tokens_by_rank
            else _encode_piece(f"<gap {rank}>", 0, _CONTROL)
        )
        for rank in range(unk_id)
    ]
    # Trainer fields: model type, vocabulary size, unknown id, and the BOS, EOS and padding ids (all disabled).
    trainer_spec = _encode_message(
        (3, _BPE), (4, unk_id + 1), (40, unk_id), (41, -1), (42, -1), (43, -1)
    )
    # Normaliser fields: name, and the flags for adding, collapsing and escaping whitespace (all disabled).
    normaliser_spec = _encode_message(
        (1, b"identity"), (3, False), (4, False), (5, False)
    )
    return _encode_message(
        *((1, piece) for piece in pieces),
        (1, _encode_piece("<unk>", 0, _UNKNOWN)),
        (2, trainer_spec),
        (3, normaliser_spec),
    )


class _Encoder:
    """Per-task sentencepiece encoder that caches the packed ids of recently seen pre-tokens."""

    def __init__(
        self, model: bytes, pattern: str, unmergeable: Mapping[str, list[int]]
    ) -> None:
        self._processor = _processor(model)
        self._pattern = regex.compile(pattern)
        self._unmergeable = unmergeable
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        if len(self._known) > _PRE_TOKEN_CACHE_SIZE:
            self._known.clear()
        pre_tokens = list(
            map(
                self._split,
                texts.to_pylist(),
                pc.match_substring_regex(texts, _ADDED_CHARS_PATTERN).to_pylist(),
            )
        )
        cache_misses = list(
            set(chain.from_iterable(pre_tokens)).difference(self._known)
        )
        pieces = [_token_to_piece(pre_token.encode()) for pre_token in cache_misses]
        for pre_token, piece, merged_ids in zip(
            cache_misses,
            pieces,
            self._processor.encode(pieces, num_threads=1),
            strict=True,
        ):
            ids = self._unmergeable.get(piece, merged_ids)
            self._known[pre_token] = struct.pack(f"<{len(ids)}i", *ids)
        return pa.array(
            [
                b"".join(map(self._known.__getitem__, text_pre_tokens))
                for text_pre_tokens in pre_tokens
            ],
            pa.binary(),
        )

    def _split(self, text: str, has_added_chars: bool) -> list[str]:
        if not has_added_chars:
            return self._pattern.findall(text, concurrent=False)
        return [
            text[slice(*match.span())]
            for match in self._pattern.finditer(
                regex.sub(_ADDED_CHARS_PATTERN, _UNASSIGNED, text)
            )
        ]


def _decode(id_lists: pa.Array, token_bytes: pa.Array) -> pa.Array:
    ids = id_lists.flatten()
    in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(token_bytes)))
    lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    decoded = pc.binary_join(
        build_list_array(token_bytes.take(pc.if_else(in_range, ids, None)), lengths),
        b"",
    )
    return pc.if_else(id_lists.is_valid(), decoded, None)


def _load_token_bytes(model: bytes) -> pa.Array:
    """Build the id-to-bytes lookup table by taking the low byte of each character in each model piece."""
    processor = _processor(model)
    pieces = processor.id_to_piece(list(range(len(processor))))
    return pa.array(
        [
            None if piece[0] == "<" else piece.encode("utf-16-le")[::2]
            for piece in pieces
        ],
        pa.binary(),
    )


def _processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def _token_to_piece(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", _BYTE_ALPHABET)[0]


def _encode_piece(text: str, score: int, piece_type: int) -> bytes:
    return _encode_message((1, text.encode()), (2, float(score)), (3, piece_type))


def _encode_message(*fields: tuple[int, bytes | float | int]) -> bytes:
    """Encode (field number, value) pairs in the protobuf wire format."""
    encoded = bytearray()
    for field_number, value in fields:
        if isinstance(value, bytes):
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(value))
                + value
            )
        elif isinstance(value, float):
            encoded += _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
        else:
            encoded += _encode_varint(field_number << 3) + _encode_varint(value % 2**64)
    return bytes(encoded)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
