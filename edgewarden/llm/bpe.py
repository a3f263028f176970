"""Byte-level BPE encoding and decoding of documents, matching the tokenizers library's ids."""

import json
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from edgewarden.llm.arrays import Ragged, lengths_to_offsets
from edgewarden.llm.batches import Columns, with_computed_columns
from edgewarden.llm.merges import MergeTable
from edgewarden.llm.piece_cache import ID_TYPE, PieceCache

# Tokenizer files map these bytes to the same code points, and all others to U+0100 and above.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
_CODEPOINT_TO_BYTE = {0x100 + i: byte for i, byte in enumerate(_UNPRINTABLE)}

_BYTES = [bytes([byte]) for byte in range(256)]
_IS_LETTER = bytes(byte.isalpha() for byte in _BYTES)
_IS_OTHER_ASCII = bytes(byte.isascii() and not byte.isalpha() for byte in _BYTES)
# In UTF-8, all non-ASCII whitespace starts with one of these four bytes.
_IS_NON_SPACE_START = bytes(
    byte > b" " and byte not in b"\xc2\xe1\xe2\xe3" for byte in _BYTES
)
# Latin or Cyrillic letters after an optional space form one word and need no pre-tokenization.
_SINGLE_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+")


def _validate_byte_level_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        config["normalizer"]
        or model["type"] != "BPE"
        or any(model.get(option) for option in unsupported_options)
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError(
            "only byte-level BPE without a normalizer or word affixes is supported"
        )


class _Vocabulary:
    """The tokens, added tokens and merges of a ``tokenizer.json`` file, as bytes."""

    def __init__(self, tokenizer_path: str):
        config = json.loads(Path(tokenizer_path).read_text("utf-8"))
        _validate_byte_level_config(config)
        model = config["model"]
        self.tokens = {
            self._bytes(token): token_id for token, token_id in model["vocab"].items()
        }
        self.added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.merges = [(self._bytes(left), self._bytes(right)) for left, right in pairs]

    @staticmethod
    def _bytes(token: str) -> bytes:
        return token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")

    def spellings(self) -> pa.Array:
        """Return an id-to-bytes lookup table with a trailing empty entry for unknown ids."""
        by_id = {
            token_id: token
            for token, token_id in (*self.tokens.items(), *self.added.items())
        }
        return pa.array(
            [by_id.get(i, b"") for i in range(max(by_id) + 2)], pa.large_binary()
        )


class _Encoder:
    """Splits texts into chunks at word boundaries and encodes each chunk word by word."""

    def __init__(self, vocabulary: _Vocabulary):
        self._table = MergeTable(vocabulary.tokens, vocabulary.merges)
        self._added = vocabulary.added
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            b"|".join(map(re.escape, longest_first)) or b"(?!)"
        )

    def chunk_bounds(self, texts: Ragged) -> np.ndarray:
        """Return offsets of context-independent word boundaries; an added token is one chunk."""
        raw = texts.values.tobytes()
        is_letter, is_other_ascii, is_non_space_start = (
            np.frombuffer(raw.translate(table), bool)
            for table in (_IS_LETTER, _IS_OTHER_ASCII, _IS_NON_SPACE_START)
        )
        added_spans = [
            match.span()
            for start, end in zip(
                texts.offsets[:-1].tolist(), texts.offsets[1:].tolist()
            )
            for match in self._added_pattern.finditer(raw, start, end)
        ]
        is_boundary = np.zeros(len(raw) + 1, bool)
        is_boundary[texts.offsets] = True
        is_boundary[[offset for span in added_spans for offset in span]] = True
        is_boundary[:-2] |= (
            (texts.values[:-1] == ord(" "))
            & is_non_space_start[1:]
            & ~is_boundary[1:-1]
        )
        is_boundary[1:-1] |= is_letter[:-1] & is_other_ascii[1:]
        for start, end in added_spans:
            is_boundary[start + 1 : end] = False
        return np.flatnonzero(is_boundary)

    def encode_chunks(self, chunks: list[bytes]) -> Ragged:
        """Return the token ids of each chunk."""
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        lengths, n_words = [], []
        for chunk in chunks:
            text = chunk.decode()
            # The pre-tokenizer emits one character per byte, so lengths are in bytes either way.
            words = (
                [chunk]
                if _SINGLE_WORD_PATTERN.fullmatch(text)
                else [word for word, _ in pre_tokenize(text)]
            )
            lengths.extend(map(len, words))
            n_words.append(len(words))
        words = Ragged(
            np.frombuffer(b"".join(chunks), np.uint8), lengths_to_offsets(lengths)
        )
        ids = self._table.encode(words).regroup(lengths_to_offsets(n_words))
        return self._with_added_tokens(chunks, ids)

    def _with_added_tokens(self, chunks: list[bytes], ids: Ragged) -> Ragged:
        added_ids = np.array([self._added.get(chunk, -1) for chunk in chunks])
        rows = ids.row_numbers()
        is_bpe_token = added_ids[rows] < 0
        added_rows = np.flatnonzero(added_ids >= 0)
        values = np.concatenate([ids.values[is_bpe_token], added_ids[added_rows]])
        return Ragged.of_rows(
            values, np.concatenate([rows[is_bpe_token], added_rows]), len(chunks)
        )


def _decode_token_ids(ids: Ragged, id_to_bytes: pa.Array) -> list[str]:
    unknown_id = len(id_to_bytes) - 1
    lookup_ids = np.where(
        (ids.values >= 0) & (ids.values < unknown_id), ids.values, unknown_id
    )
    texts = Ragged.of_bytes(id_to_bytes.take(lookup_ids)).regroup(ids.offsets)
    return [text.tobytes().decode(errors="replace") for text in texts]


def encode_documents(
    docs: DataFrame, tokenizer_path: str, *, binary: bool = False, decode: bool = False
) -> DataFrame:
    """Tokenize each document's full ``text``, adding ``n_tokens`` and ``token_ids``.

    ``tokenizer_path`` points to a byte-level BPE ``tokenizer.json``, needed only on the driver.
    There is no special token insertion, truncation or padding, but an added token that appears in
    the text is encoded as its id. With ``binary``, ids are stored as little-endian uint32 bytes
    instead of an array. ``decode`` adds the result of ``decode_documents`` without a second Python
    worker per task.

    Null or empty text yields no tokens, and invalid UTF-8 is treated as U+FFFD. Rows are encoded
    independently, regardless of id or length, with no shuffle. Empty input gives empty output.
    Existing columns with the output names are replaced.
    """
    vocabulary = _Vocabulary(tokenizer_path)
    encoder = _Encoder(vocabulary)
    id_to_bytes = vocabulary.spellings()

    def make_encode_func() -> Callable:
        cache = PieceCache(encoder.encode_chunks)

        def encode(column: pa.Array) -> Columns:
            texts = Ragged.of_bytes(column)
            bounds = encoder.chunk_bounds(texts)
            ids_by_chunk = cache.encode(Ragged(texts.values, bounds))
            ids = ids_by_chunk.regroup(np.searchsorted(bounds, texts.offsets))
            encoded = ids.lengths, ids.to_bytes() if binary else ids.to_lists()
            return (
                (*encoded, _decode_token_ids(ids, id_to_bytes)) if decode else encoded
            )

        return encode

    schema = f"n_tokens BIGINT, token_ids {'BINARY' if binary else 'ARRAY<INT>'}"
    schema += ", decoded_text STRING" if decode else ""
    return with_computed_columns(
        docs, make_encode_func, schema, F.make_valid_utf8("text")
    )


def decode_documents(encoded_docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded_text`` by decoding the array or binary ``token_ids`` from ``encode_documents``.

    Added tokens decode to their text. Null and unknown ids are skipped, a null list decodes to an
    empty string, and invalid UTF-8 becomes U+FFFD. An existing ``decoded_text`` column is replaced.
    """
    id_to_bytes = _Vocabulary(tokenizer_path).spellings()
    is_binary = dict(encoded_docs.dtypes)["token_ids"] == "binary"

    def decode(column: pa.Array) -> Columns:
        ids = Ragged.of_bytes(column, ID_TYPE) if is_binary else Ragged.of_lists(column)
        return [_decode_token_ids(ids, id_to_bytes)]

    ids = F.col("token_ids") if is_binary else F.array_compact("token_ids")
    return with_computed_columns(
        encoded_docs, lambda: decode, "decoded_text STRING", ids
    )
