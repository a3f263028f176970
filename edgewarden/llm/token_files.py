"""Store a corpus as a single token id stream in bit-packed, random-access files for training.

A location contains ``bit_packing`` files under ``tokens`` and a Parquet ``manifest`` listing each
``file`` with its ``start`` offset in the stream and its ``n_tokens``. Each task attempt writes
uniquely named files and only successful attempts are recorded in the manifest, so executor loss
cannot corrupt or duplicate data. Executors access the location through ``pyarrow.fs``.
"""

import re
import uuid
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from edgewarden.llm.arrays import Ragged, lengths_to_offsets
from edgewarden.llm.batches import Columns, map_slices, cache_per_worker, iter_tuples
from edgewarden.llm.bit_packing import TokenFile, TokenFileWriter, min_bit_width
from edgewarden.llm.ordering import compute_partition_offsets
from edgewarden.llm.piece_cache import ID_TYPE, PieceCache
from edgewarden.llm.words import split_words
from edgewarden.plans.checkpoints import Checkpoint
from edgewarden.sources.files import create_folder, join_path, list_names, qualify_path

_WORDS_PER_CALL = 256
_WORD_CACHE_SIZE = 1_200_000


def _open_tokens_folder(location: str) -> pyarrow.fs.FileSystem:
    """Return a file system rooted at the ``tokens`` folder of a Hadoop-qualified location."""
    uri = quote(re.sub("^s3[an]:", "s3:", location), safe=":/@")
    file_system, path = pyarrow.fs.FileSystem.from_uri(f"{uri}/tokens")
    return pyarrow.fs.SubTreeFileSystem(path, file_system)


class _TextEncoder:
    """Encodes texts with the tokenizers library and appends ``end_id`` to each."""

    def __init__(self, tokenizer_json: str, end_id: int, by_word: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._cache = (
            PieceCache(self._encode_words, _WORD_CACHE_SIZE) if by_word else None
        )

    def _encode_words(self, words: list[bytes]) -> Ragged:
        ids, lengths = [], []
        for start in range(0, len(words), _WORDS_PER_CALL):
            chunk = [word.decode() for word in words[start : start + _WORDS_PER_CALL]]
            encoded = self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids.extend(encoded.ids)
            lengths.append(
                np.bincount(np.array(encoded.word_ids, int), minlength=len(chunk))
            )
        return Ragged(
            np.array(ids, ID_TYPE), lengths_to_offsets(np.concatenate(lengths))
        )

    def _encode_whole(self, texts: pa.Array) -> Ragged:
        encode = self._tokenizer.encode
        rows = [
            encode(text or "", add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return Ragged(
            np.fromiter(chain(*rows), ID_TYPE), lengths_to_offsets(list(map(len, rows)))
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text, terminated by ``end_id``."""
        if self._cache is None:
            ids = self._encode_whole(texts)
        else:
            words = split_words(texts)
            ids = self._cache.encode(words.spellings).regroup(words.offsets)
        terminated_ids = np.insert(ids.values, ids.offsets[1:], self._end_id)
        return Ragged(terminated_ids, lengths_to_offsets(ids.lengths + 1))


def write_token_files(
    docs: DataFrame,
    location: str,
    tokenizer_path: str,
    *,
    end_id: int,
    by_word: bool = False,
    file_tokens: int = 64 * 1024 * 1024,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write the ids in ``doc_id`` order.

    ``location`` must be new or empty. Files roll over once they reach ``file_tokens`` ids.
    ``by_word`` caches the encoding of each distinct word, which is several times faster. It gives
    the same ids if the tokenizer drops whitespace and encodes words independently.

    Null or empty text produces only ``end_id``, and invalid UTF-8 is replaced with U+FFFD. Null
    ``doc_id`` values sort last. Rows sharing a ``doc_id`` are all written, ordered by text hash.
    Empty input produces an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    if list_names(spark, location):
        raise FileExistsError(f"{location} is not empty")
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    bit_width = min_bit_width(
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    )
    create_folder(spark, join_path(location, "tokens"))
    output_path = qualify_path(spark, location)
    get_encoder = cache_per_worker(
        spark, lambda: _TextEncoder(tokenizer_json, end_id, by_word)
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        tokens_written = 0
        for file_index, first_batch in enumerate(batches):
            name = f"{partition_id:06}-{file_index:04}-{uuid.uuid4().hex}.bin"
            with _open_tokens_folder(output_path).open_output_stream(name) as stream:
                writer = TokenFileWriter(stream, bit_width)
                for batch in chain([first_batch], batches):
                    writer.add_block(
                        batch["doc_id"], get_encoder().encode(batch["text"])
                    )
                    if writer.n_tokens >= file_tokens:
                        break
                writer.finish()
            yield [partition_id], [name], [tokens_written], [writer.n_tokens]
            tokens_written += writer.n_tokens

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    sort_keys = (F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    schema = "partition INT, file STRING, offset BIGINT, n_tokens BIGINT"
    with Checkpoint(map_slices(sorted_texts, write_partition, schema)) as files:
        file_offsets = files.rows.join(
            compute_partition_offsets(files.rows, "n_tokens"), "partition"
        )
        manifest = file_offsets.selectExpr(
            "file", "partition_start + offset AS start", "n_tokens"
        )
        manifest.write.parquet(join_path(location, "manifest"))


def _read_manifest(spark: SparkSession, location: str) -> DataFrame:
    reader = spark.read.schema("file STRING, start BIGINT, n_tokens BIGINT")
    return reader.parquet(join_path(location, "manifest"))


def read_token_files(
    spark: SparkSession, location: str, *, binary: bool = False
) -> DataFrame:
    """Read the token files into one ``(doc_id, start, n_tokens, token_ids)`` row per document.

    ``start`` is the document's offset in the token stream. With ``binary``, ``token_ids`` holds
    the bytes of little-endian unsigned 32-bit integers instead of an array.
    """
    input_path = qualify_path(spark, location)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for name, file_start, _ in iter_tuples(batches):
            with _open_tokens_folder(input_path).open_input_file(name) as file:
                for doc_ids, starts, ids in TokenFile(file).blocks():
                    token_ids = ids.to_bytes() if binary else ids.to_lists()
                    yield doc_ids, file_start + starts, ids.lengths, token_ids

    manifest = _read_manifest(spark, location)
    one_file_per_task = manifest.repartitionByRange(max(manifest.count(), 1), "start")
    ids_type = "BINARY" if binary else "ARRAY<INT>"
    schema = f"doc_id BIGINT, start BIGINT, n_tokens BIGINT, token_ids {ids_type}"
    return map_slices(one_file_per_task, read_partition, schema)


def read_token_range(
    spark: SparkSession, location: str, start: int, end: int
) -> np.ndarray:
    """Read the token ids in ``[start, end)``, stopping early at the end of the stream."""
    overlaps = (F.col("start") < end) & (F.col("start") + F.col("n_tokens") > start)
    folder = _open_tokens_folder(qualify_path(spark, location))
    chunks = [np.empty(0, ID_TYPE)]
    for name, file_start, n_tokens in (
        _read_manifest(spark, location).filter(overlaps).sort("start").collect()
    ):
        with folder.open_input_file(name) as file:
            chunks.append(
                TokenFile(file).tokens(
                    max(start - file_start, 0), min(end - file_start, n_tokens)
                )
            )
    return np.concatenate(chunks)
