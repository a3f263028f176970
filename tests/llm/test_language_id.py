from edgewarden.llm import jobs
from edgewarden.llm.language_id import fit_dictionaries, identify_languages
from tests.llm.corpora import EDGE_CASE_TEXTS, make_docs_df

# Sample text in two synthetic languages.
FIRST = "kalamar tovinek suromal pelitan "
SECOND = "zhugdro brwexq ychtufs gnorzhw "


def test_predictions_are_accurate_on_held_out_documents(spark, medium_dir):
    docs = jobs.read_corpus_table(spark, medium_dir, "documents")
    held_out = jobs.document_languages(spark, medium_dir).filter("held_out")
    rows = held_out.join(docs, "doc_id").collect()
    accepted = [row for row in rows if not row.rejected]
    assert sum(row.lang_pred == row.lang for row in rows) > 0.98 * len(rows)
    assert sum(row.lang_pred == row.lang for row in accepted) > 0.99 * len(accepted)
    assert len(accepted) > 0.9 * len(rows)
    assert all(0 <= row.score <= 1 for row in rows)


def test_dictionaries_are_bounded_and_independent_of_partitioning(spark, small_dir):
    docs = jobs.read_corpus_table(spark, small_dir, "documents")
    baseline, repartitioned = (
        fit_dictionaries(df, sample_docs=10, dictionary_bytes=2000)
        for df in (docs, docs.repartition(5))
    )
    assert baseline == repartitioned and len(baseline) > 1
    assert all(len(content) <= 2000 for content in baseline.values())


def test_training_and_prediction_handle_edge_case_rows(spark):
    rows = [(1, FIRST, "aa"), (1, FIRST, "aa"), (None, SECOND, "bb"), (2, None, "cc")]
    rows.append((3, "no label", None))
    train_docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING")
    dictionaries = fit_dictionaries(train_docs)
    assert list(dictionaries) == ["aa", "bb"]
    texts = [
        FIRST.upper(),
        FIRST * 100 + SECOND * 30_000,
        "q",
        "12 ?",
        *EDGE_CASE_TEXTS,
    ]
    docs = make_docs_df(spark, [(None, text) for text in texts], "margin")
    predictions = [row[2:] for row in identify_languages(docs, dictionaries).collect()]
    assert [lang_pred for _, _, lang_pred in predictions[:2]] == ["aa", "bb"]
    assert predictions[2] == ("aa", 0.0, "und")
    assert predictions[3:7] == [("und", 0.0, "und")] * 4


def test_empty_tables(spark):
    assert fit_dictionaries(make_docs_df(spark, [], "lang")) == {}
    assert (
        identify_languages(make_docs_df(spark, [(1, "word")]), {}).first().lang_pred
        == "und"
    )
    assert (
        identify_languages(make_docs_df(spark, [(1, "word")]), {"aa": b"a "})
        .first()
        .margin
        == 1
    )
    assert identify_languages(make_docs_df(spark, []), {"aa": b"a "}).count() == 0
