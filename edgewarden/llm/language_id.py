"""Compression-based language identification with one zstandard dictionary per language."""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from edgewarden.llm.batches import Columns, with_computed_columns
from edgewarden.plans.ranking import top_per_group

UNDETERMINED = "und"

# Cap the number of labels so the combined dictionaries are small enough to broadcast.
MAX_LANGUAGES = 500
# Compress in blocks, or back-references into the text itself would outweigh dictionary matches.
_BLOCK_BYTES = 512
# zstd stores barely compressible blocks raw, which hides their matches. Padding prevents this.
_TAIL_PADDING = bytes(64)
_COMPRESSION_LEVEL = 5
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
# Split scripts written without spaces into chunks about the length of a long word.
_WORD_CHUNK_PATTERN = r"\p{L}[\p{L}\p{M}]{0,23}"


def _sample_per_language(
    labelled: DataFrame, counts: list[Row], sample_docs: int
) -> DataFrame:
    """Sample up to ``sample_docs`` rows per language by ``doc_id`` hash."""
    counts_df = labelled.sparkSession.createDataFrame(
        counts, "lang STRING, n_docs BIGINT"
    )
    # Prefilter to about twice the sample size to keep the sort and shuffle small.
    is_sampled = F.pmod(F.xxhash64("doc_id"), F.col("n_docs")) < 2 * sample_docs
    prefiltered = labelled.join(F.broadcast(counts_df), "lang").filter(
        is_sampled | F.isnull("doc_id")
    )
    return top_per_group(
        prefiltered, "lang", "xxhash64(doc_id), xxhash64(text)", sample_docs
    )


def fit_dictionaries(
    docs: DataFrame, *, sample_docs: int = 500, dictionary_bytes: int = 64 * 1024
) -> dict[str, bytes]:
    """Build a raw-content dictionary for each ``lang`` from up to ``sample_docs`` full texts.

    Each dictionary holds the words with the highest document frequency in the sample, up to
    ``dictionary_bytes``. The most frequent come last, where back-references are cheapest. Languages
    are ordered by descending row count.

    Duplicate texts count once. Rows without a language label or without letters contribute no
    words, and empty input gives no dictionaries.
    """
    labelled = docs.select("doc_id", "text", "lang").filter("lang IS NOT NULL")
    counts = (
        labelled.groupBy("lang")
        .count()
        .sort(F.desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} language labels")
    texts = (
        _sample_per_language(labelled, counts, sample_docs)
        .select("lang", "text")
        .distinct()
    )
    tokens = F.regexp_extract_all(F.lower("text"), F.lit(_WORD_CHUNK_PATTERN), 0)
    words = texts.select("lang", F.explode(F.array_distinct(tokens)).alias("word"))
    frequency_window = Window.partitionBy("lang").orderBy(
        F.desc("count"), F.xxhash64("word"), "word"
    )
    cumulative_bytes = F.sum(F.octet_length("word") + 1).over(frequency_window)
    word_counts = (
        words.groupBy("lang", "word").count().withColumn("filled", cumulative_bytes)
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("filled", "word")), asc=False)[
        "word"
    ]
    top_words = word_counts.filter(F.col("filled") <= dictionary_bytes)
    contents = dict(
        top_words.groupBy("lang").agg(F.array_join(sorted_words, " ")).collect()
    )
    return {
        lang: f"{contents[lang]} ".encode() for lang, _ in counts if lang in contents
    }


class _DictionaryCompressors:
    """Measures a text's compressed size with each language's dictionary."""

    def __init__(self, dictionaries: Mapping[str, bytes]):
        self.languages = list(dictionaries)
        self._compressors = [
            self._primed(dictionaries[lang]) for lang in self.languages
        ]

    @staticmethod
    def _primed(content: bytes) -> zstandard.ZstdCompressor:
        parameters = zstandard.ZstdCompressionParameters.from_level(
            _COMPRESSION_LEVEL,
            source_size=_BLOCK_BYTES,
            dict_size=len(content),
            min_match=4,
            format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            write_content_size=False,
        )
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=parameters)
        return zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=parameters
        )

    def closest(self, text: str | None) -> tuple[str, float]:
        """Return the best-compressing language and its relative margin over the runner-up."""
        if text is None or not self.languages:
            return UNDETERMINED, 0.0
        data = b" %b " % b" ".join(
            text.lower().encode().translate(_LETTERS_ONLY).split()
        )
        blocks = [
            data[offset : offset + _BLOCK_BYTES] + _TAIL_PADDING
            for offset in range(0, len(data), _BLOCK_BYTES)
        ]
        sizes = [
            sum(len(compressor.compress(block)) for block in blocks)
            for compressor in self._compressors
        ]
        min_size, *other_sizes = sorted(sizes)
        return self.languages[sizes.index(min_size)], (
            1 - min_size / other_sizes[0] if other_sizes else 1.0
        )


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], *, min_margin: float = 0.01
) -> DataFrame:
    """Add ``closest_lang``, ``margin`` and ``lang_pred`` to ``docs``, based only on the full text.

    ``closest_lang`` is the language whose dictionary best compresses the lowercased words; ties go
    to the earlier dictionary. ``margin``, from 0 to 1, is the fraction of bytes saved over the
    runner-up, or 1 if there is none. ``lang_pred`` is that language, or ``und`` if the margin is
    below ``min_margin``.

    If the text is null or has no letters, or there are no dictionaries, both language columns are
    ``und`` and the margin is 0. Rows are classified independently, regardless of id or length.
    Existing columns with the same names as the output columns are overwritten.
    """
    broadcast_dictionaries = docs.sparkSession.sparkContext.broadcast(
        dict(dictionaries)
    )

    def make_classifier() -> Callable:
        compressors = _DictionaryCompressors(broadcast_dictionaries.value)

        def classify(texts: pa.Array) -> Columns:
            closest_langs, margins = zip(*map(compressors.closest, texts.to_pylist()))
            predictions = np.where(
                np.array(margins) >= min_margin, closest_langs, UNDETERMINED
            )
            return closest_langs, margins, predictions.tolist()

        return classify

    valid_text = F.when(F.col("text").rlike(r"\p{L}"), F.make_valid_utf8("text"))
    schema = "closest_lang STRING, margin DOUBLE, lang_pred STRING"
    return with_computed_columns(docs, make_classifier, schema, valid_text)
