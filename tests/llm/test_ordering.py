"""Rows must stay distinguishable even when very many have a duplicate or null id."""

import pytest

from edgewarden.llm.jaccard import drop_near_duplicates
from edgewarden.llm.substrings import remove_repeated_spans
from tests.llm.corpora import make_docs_df


@pytest.fixture(scope="module")
def colliding(spark):
    """Return two synthetic texts with the same 32-bit hash."""
    return spark.sql("""SELECT min(text), max(text)
           FROM (SELECT 'a b ' || md5(string(id)) AS text FROM range(300000))
           GROUP BY hash(text) HAVING count(*) > 1 ORDER BY 1""").first()


def test_span_removal_distinguishes_null_id_rows_with_hash_collision(spark, colliding):
    duplicate_text, unique_text = colliding
    docs = make_docs_df(
        spark, [(1, duplicate_text), (None, duplicate_text), (None, unique_text)]
    )
    kept_texts = [
        row.kept_text for row in remove_repeated_spans(docs, window=3).collect()
    ]
    assert sorted(kept_texts) == ["", duplicate_text, unique_text]


def test_dedup_distinguishes_null_id_rows_with_hash_collision(spark, colliding):
    duplicate_text, unique_text = colliding
    deduplicated = drop_near_duplicates(
        make_docs_df(
            spark, [(1, duplicate_text), (None, duplicate_text), (None, unique_text)]
        )
    )
    assert sorted(row.text for row in deduplicated.collect()) == [
        duplicate_text,
        unique_text,
    ]
