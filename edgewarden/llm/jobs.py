"""Predefined corpus jobs: ``job(spark, data_dir)`` applies one operator to a whole table.

Each job returns a few compact columns per row, with digests in place of texts and token ids. Call
the underlying operators to get the full texts, spans, ids and files.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewarden.llm.bpe import encode_documents
from edgewarden.llm.class_model import fit_class_model, score_documents
from edgewarden.llm.decontamination import find_contamination
from edgewarden.llm.extraction import extract_main_text, infer_wrappers
from edgewarden.llm.jaccard import near_duplicate_groups
from edgewarden.llm.language_id import fit_dictionaries, identify_languages
from edgewarden.llm.quality import apply_quality_rules
from edgewarden.llm.sharding import assign_shards
from edgewarden.llm.substrings import remove_repeated_spans
from edgewarden.llm.token_files import read_token_files, write_token_files
from edgewarden.plans.checkpoints import new_scratch_location
from edgewarden.plans.sizes import input_bytes
from edgewarden.sources.files import join_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
ROUND_TRIP_DIGESTS = (
    "sha2(token_ids, 256) AS ids_sha256",
    "sha2(decoded_text, 256) AS decoded_sha256",
)

# A single-file table below this size likely has one row group, so only one task would read it.
_SMALL_FILE_BYTES = 64 * 1024 * 1024
# ASCII whitespace other than a single space. The leading character class keeps matching cheap.
_IRREGULAR_WHITESPACE_PATTERN = r"\s(?:\s+|(?<! ))"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, repartitioning a single small file for parallelism."""
    df = spark.read.parquet(join_path(data_dir, f"{name}.parquet"))
    if input_bytes(df) < _SMALL_FILE_BYTES and len(df.inputFiles()) == 1:
        n_partitions = min(spark.sparkContext.defaultParallelism, input_bytes(df) >> 20)
        return df.repartition(n_partitions, df.columns[0]) if n_partitions > 1 else df
    return df


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _is_held_out(n_folds: int) -> Column:
    """Return whether a document is in the held-out fold; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(2)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a class bigram model trained on six of seven folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_class_model(docs.filter(~_is_held_out(7)))
    return score_documents(docs, model).select(
        "doc_id",
        _is_held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with byte-level BPE, and return digests of both results."""
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded = encode_documents(docs, tokenizer_path, binary=True, decode=True)
    return encoded.selectExpr("doc_id", "n_tokens", *ROUND_TRIP_DIGESTS)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's contaminated words and matched benchmark items by 10-gram overlap."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def packed_token_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as bit-packed token ids, then read the files back and summarize them."""
    output_path = output or new_scratch_location(spark, "tokens")
    docs = read_corpus_table(spark, data_dir, "documents")
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(docs, output_path, tokenizer_path, end_id=2, by_word=True)
    reloaded = read_token_files(spark, output_path, binary=True)
    return reloaded.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every previously seen 20-word span, and return a digest of the remaining text."""
    normalized_text = F.trim(
        F.regexp_replace("kept_text", _IRREGULAR_WHITESPACE_PATTERN, " ")
    )
    return remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.coalesce(normalized_text, F.lit("")), 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, and flag low-margin predictions."""
    docs = read_corpus_table(spark, data_dir, "documents")
    dictionaries = fit_dictionaries(docs.filter(~_is_held_out(4)))
    return identify_languages(docs, dictionaries).select(
        "doc_id",
        _is_held_out(4).alias("held_out"),
        F.col("closest_lang").alias("lang_pred"),
        F.col("margin").alias("score"),
        (F.col("lang_pred") != F.col("closest_lang")).alias("rejected"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page using the wrapper inferred for its host."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, infer_wrappers(pages))
    return extracted.select("page_id", "url", "text", "n_chars")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules; ``base_failed`` flags word count or repeated word failures."""
    return apply_quality_rules(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "arrays_overlap(failed_rules, array('word_count', 'repeated_word_share')) AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "component_size")


def shuffled_shards(spark: SparkSession, data_dir: str, *, seed: int = 0) -> DataFrame:
    """Shuffle all documents into 16 shards whose row counts differ by at most one."""
    doc_stats = read_corpus_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "bigint(octet_length(coalesce(text, ''))) + 1 AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    return assign_shards(doc_stats, 16, seed=seed).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )
