"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All
stages except the last preserve the columns of ``documents``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewarden.llm.bpe import encode_documents
from edgewarden.llm.decontamination import find_contamination
from edgewarden.llm.jaccard import drop_near_duplicates
from edgewarden.llm.jobs import (
    BYTE_TOKENIZER,
    ROUND_TRIP_DIGESTS,
    read_corpus_table,
    get_tokenizer_path,
)
from edgewarden.llm.quality import apply_quality_rules
from edgewarden.llm.substrings import remove_repeated_spans
from edgewarden.plans.checkpoints import ShuffleCleanupCheckpoint


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Pack passthrough columns into an ``original`` struct so operators cannot overwrite them."""
    passthrough = F.struct("*").withField("text", F.lit(""))
    return docs.select("doc_id", "text", passthrough.alias("original"))


def _restore_passthrough_columns(df: DataFrame, **overrides: Column) -> DataFrame:
    """Reverse ``_pack_passthrough_columns``, applying ``overrides`` to existing columns only."""
    values = {"text": F.col("text"), **overrides}
    names = df.schema["original"].dataType.names
    return df.select(
        *(values.get(name, F.col("original")[name]).alias(name) for name in names)
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return _restore_passthrough_columns(
        apply_quality_rules(_pack_passthrough_columns(docs)).filter("kept")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the first. Documents with no words are all kept."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen 20-word spans and drop documents whose words are all removed.

    Documents without such spans, including those with null or empty text, are unchanged.
    """
    deduped = remove_repeated_spans(_pack_passthrough_columns(docs)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    n_chars = F.expr("if(n_removed > 0, length(kept_text), original.n_chars)")
    return _restore_passthrough_columns(
        deduped, text=F.col("kept_text"), n_chars=n_chars
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    flagged = find_contamination(
        _pack_passthrough_columns(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _restore_passthrough_columns(flagged.filter("NOT contaminated"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into little-endian uint32 ``token_ids``. Null text yields no ids.

    Includes digests of the ids and of the decoded text so that consumers can verify both.
    """
    encoded = encode_documents(
        docs, get_tokenizer_path(BYTE_TOKENIZER), binary=True, decode=True
    )
    return encoded.selectExpr("doc_id", "n_tokens", *ROUND_TRIP_DIGESTS, "token_ids")


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    prev_checkpoint = None
    for _, stage in STAGES:
        checkpoint = ShuffleCleanupCheckpoint(stage(spark, docs, sf_dir))
        if prev_checkpoint is not None:
            prev_checkpoint.discard()
        docs = checkpoint.rows
        prev_checkpoint = checkpoint
    return docs
