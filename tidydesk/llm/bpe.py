"""Byte-level BPE encoding and decoding from a rank file, using sentencepiece to apply the merges.

Sentencepiece merges characters by score, whereas a rank file merges bytes by rank. Each byte is therefore
mapped to a unique character, each token becomes a piece scored by its negative rank, and normalisation is
disabled. The model is serialised directly from the vocabulary, with no training.
"""

import base64
import struct
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tidydesk.llm.batches import (
    BatchFunction,
    batch_column,
    make_binary_array,
    flatten_binary,
    lengths_to_offsets,
    encode_utf8,
)
from tidydesk.llm.token_ids import (
    WordCache,
    ids_from_arrow,
    ids_to_arrow,
    ids_type,
    flatten_id_lists,
)

# Pre-tokenisation pattern of the public byte-level vocabularies: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map bytes to the characters U+0100 to U+01FF, which have no special meaning in sentencepiece.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_CHAR.items()}

# Field numbers and enum values of sentencepiece's ModelProto.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE, _SCORE, _PIECE_TYPE = 1, 2, 3
_MODEL_TYPE = 3
_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5
_UNKNOWN_PIECE, _BPE_MODEL = 2, 2


def _encode_varint(number: int) -> bytes:
    return (
        bytes([number])
        if number < 0x80
        else bytes([number & 0x7F | 0x80]) + _encode_varint(number >> 7)
    )


def _encode_protobuf_field(number: int, value: int | float | bytes) -> bytes:
    """Encode one field in the protobuf wire format."""
    if isinstance(value, bytes):
        return _encode_varint(number << 3 | 2) + _encode_varint(len(value)) + value
    if isinstance(value, float):
        return _encode_varint(number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(number << 3) + _encode_varint(value)


def _bytes_to_chars(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


@dataclass(frozen=True)
class Vocabulary:
    """A serialised sentencepiece ``model`` and the token rank of each of its pieces, in ascending order."""

    model: bytes
    ranks: np.ndarray

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> "Vocabulary":
        """Build a vocabulary from token ranks. All 256 bytes must be tokens so that any text can be encoded."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        tokens = sorted(ranks, key=ranks.get)
        pieces = [
            _encode_protobuf_field(_PIECE, _bytes_to_chars(token).encode())
            + _encode_protobuf_field(_SCORE, -float(ranks[token]))
            for token in tokens
        ]
        pieces.append(
            _encode_protobuf_field(_PIECE, b"<unk>")
            + _encode_protobuf_field(_PIECE_TYPE, _UNKNOWN_PIECE)
        )
        disabled_flags = [
            _encode_protobuf_field(flag, 0)
            for flag in (
                _ADD_DUMMY_PREFIX,
                _REMOVE_EXTRA_WHITESPACES,
                _ESCAPE_WHITESPACES,
            )
        ]
        fields = [
            *[_encode_protobuf_field(_PIECES, piece) for piece in pieces],
            _encode_protobuf_field(
                _TRAINER_SPEC, _encode_protobuf_field(_MODEL_TYPE, _BPE_MODEL)
            ),
            _encode_protobuf_field(
                _NORMALIZER_SPEC,
                b"".join([_encode_protobuf_field(_NAME, b"identity"), *disabled_flags]),
            ),
        ]
        return cls(
            b"".join(fields), np.array([ranks[token] for token in tokens], np.uint32)
        )

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a file with one base64 token and its rank per line. The file only needs to exist on the driver."""
        lines = [
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        ]
        tokens = ((base64.b64decode(token), int(rank)) for token, rank in lines)
        return cls.from_ranks({token: rank for token, rank in tokens if token})

    def _load(self) -> tuple[sentencepiece.SentencePieceProcessor, list[str]]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        return processor, processor.id_to_piece(list(range(len(self.ranks))))

    def encoder(self, packed: bool) -> BatchFunction:
        """Return a batch function that encodes UTF-8 texts as token ids."""
        processor, pieces = self._load()
        piece_to_ids = {piece: [piece_id] for piece_id, piece in enumerate(pieces)}
        # Regex engines differ in Unicode version; this one matches the same letters and digits as tiktoken.
        pre_tokenise = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str

        def encode_words(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
            matches = [pre_tokenise(word) for word in words]
            pre_tokens = [
                _bytes_to_chars(match.encode())
                for word_matches in matches
                for match, _ in word_matches
            ]
            merged_ids = (
                processor.encode(pre_tokens, num_threads=1) if pre_tokens else []
            )
            # A pre-token found in the vocabulary is encoded as that token, even if no merge sequence produces it.
            piece_ids, offsets = flatten_id_lists(
                list(map(piece_to_ids.get, pre_tokens, merged_ids))
            )
            return (
                self.ranks[piece_ids],
                offsets[
                    lengths_to_offsets([len(word_matches) for word_matches in matches])
                ],
            )

        cache = WordCache(encode_words)
        return lambda texts: ids_to_arrow(*cache(texts), packed)

    def decoder(self) -> BatchFunction:
        """Return a batch function that decodes token ids to bytes."""
        unknown_id = int(self.ranks[-1]) + 1
        tokens = ["\N{REPLACEMENT CHARACTER}".encode()] * (unknown_id + 1)
        for rank, piece in zip(self.ranks.tolist(), self._load()[1]):
            tokens[rank] = piece.translate(_CHAR_TO_BYTE).encode("latin-1")
        token_lookup = pa.array(tokens, pa.large_binary())

        def decode_ids(column: pa.Array) -> pa.Array:
            ids, offsets = ids_from_arrow(column)
            data, token_offsets = flatten_binary(
                token_lookup.take(np.minimum(ids, unknown_id))
            )
            return make_binary_array(data, token_offsets[offsets])

        return decode_ids


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    ids_col: str = "token_ids",
    packed: bool = False,
) -> DataFrame:
    """Add the token ids of each full text as ``array<int>``, or as binary if ``packed``. Requires no shuffle.

    Special tokens are encoded as ordinary text. Null or empty text produces no ids, and duplicate rows are kept.
    """
    ids = batch_column(
        docs.sparkSession,
        lambda: vocabulary.encoder(packed),
        encode_utf8(text_col),
        ids_type(packed),
    )
    return docs.withColumn(ids_col, ids)


def decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "token_ids",
    bytes_col: str = "decoded",
) -> DataFrame:
    """Decode array or packed token ids into a new column. It is binary because a slice of ids can end mid-character.

    Null input decodes to empty bytes, and a null or out-of-vocabulary id decodes to U+FFFD.
    """
    return docs.withColumn(
        bytes_col,
        batch_column(docs.sparkSession, vocabulary.decoder, F.col(ids_col), "binary"),
    )
