import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_TEXTS, apply_random_edits


def make_clean_prose(n_words, seed):
    """Generate synthetic prose that passes the quality rules."""
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(n_words)
    )
    return " ".join(word if i % 4 else "the" for i, word in enumerate(random_words, 1))


def write_tables(spark, data_dir, doc_rows, benchmark_rows):
    docs = spark.createDataFrame(doc_rows, "doc_id BIGINT, text STRING").selectExpr(
        "*",
        "string(NULL) AS lang",
        "bigint(length(text)) AS n_chars",
        "'clash' AS kept",
        "1 AS row",
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.createDataFrame(benchmark_rows, "item_id BIGINT, text STRING")
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path, byte_tokenizer):
    article = make_clean_prose(200, 0)
    passage = make_clean_prose(61, 1)
    question = make_clean_prose(15, 2)
    texts = {
        1: article.upper(),
        2: article,
        3: apply_random_edits(article, 1, 0),
        4: f"{make_clean_prose(50, 3)}\n{passage}",
        5: f"{passage}\n{make_clean_prose(50, 4)}",
        6: f"{make_clean_prose(50, 5)} {question}",
        7: passage,
        None: make_clean_prose(30, 6),
    }
    rows = [*texts.items(), (2, article), *enumerate(EDGE_CASE_TEXTS, 100)]
    docs = write_tables(spark, tmp_path, rows, [(1, question)])
    input_dtypes = docs.dtypes
    expected_ids_by_stage = [
        [0, 2, 2, 3, 4, 5, 6, 7],
        [0, 2, 4, 5, 6, 7],
        [0, 2, 4, 5, 6],
        [0, 2, 4, 5],
    ]
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == input_dtypes
        assert sorted(row.doc_id or 0 for row in docs.collect()) == expected
    assert all(
        (row.n_chars, row.kept) == (len(row.text), "clash") for row in docs.collect()
    )
    decode = Tokenizer.from_file(byte_tokenizer).decode
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    token_ids_by_doc = {
        row.doc_id: np.frombuffer(row.token_ids, "<u4").tolist() for row in encoded
    }
    assert {
        doc_id: decode(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    } == {
        2: article,
        4: texts[4],
        5: make_clean_prose(50, 4),
        None: texts[None],
    }


def test_empty_tables_produce_empty_output(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
