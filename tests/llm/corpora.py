"""Small test corpora. All text is synthetic."""

import random

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "  Leading and TRAILING  \n\n",
    "no break em   space　\x85 \x1c\x1f end",
    "Ünï İ ß ΣΑΣ é ́ 汉字かな 🙂👩‍👧 \x00nul ٣½",
    "it's they'RE 'll ''s a\r\nb \n c   d",
    "a <|endoftext|> b  <|endoftext|><|endoftext|>c <|endoftext| <|startoftext|>",
    "same " * 60,
    "x" * 3000,
]


def words(count, seed, vocabulary=5000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def make_prose(count, seed, vocabulary=5000):
    return " ".join(words(count, seed, vocabulary))


def apply_random_edits(text, n_edits, seed):
    rng, parts = random.Random(seed), text.split()
    for edit in range(n_edits):
        parts[rng.randrange(len(parts))] = f"edit{seed}x{edit}"
    return " ".join(parts)


def make_docs_df(spark, rows, *conflicting_columns):
    """Build documents from ``(doc_id, text)`` pairs, with dummy columns to test name collisions."""
    docs = spark.createDataFrame(list(rows), "doc_id BIGINT, text STRING").coalesce(3)
    return docs.selectExpr(
        "*", *(f"'clash' AS `{name}`" for name in conflicting_columns)
    )


def split(text, lower=False):
    data = (text or "").encode()
    return (data.lower() if lower else data).split()


def collect_by_id(result):
    return {row.doc_id: row for row in result.collect()}
