import hashlib

from edgewarden.llm import jobs
from tests.llm.corpora import collect_by_id, make_docs_df, split


def test_kept_sha256_hashes_whitespace_normalized_text(spark, tmp_path):
    texts = [
        None,
        "",
        " " * 99_999,
        "\ta\vb \f\r\nc  d\n e ",
        "a\u00a0b\u2003 c\x85d\x1ce",
    ]
    make_docs_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = collect_by_id(jobs.repeated_substrings(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        assert (
            rows[doc_id].kept_sha256
            == hashlib.sha256(b" ".join(split(text))).hexdigest()
        )
