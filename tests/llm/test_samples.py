"""Samples for fitting, and searches with repeated rows."""

from pyspark.sql import functions as F

from shoplens.llm import language, search, texts, toxicity, warc


def test_long_and_missing_documents_leave_no_gap_in_the_sample(spark):
    long = "word " * 10_000
    documents = spark.createDataFrame([(i, long if i % 2 else None if i % 8 == 0 else f"text {i}") for i in range(400)], "doc_id bigint, text string")
    labels = spark.range(800).select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("label"))
    sample = texts.labelled_sample(documents, labels, 100)
    assert [sum(label == k for label, _ in sample) for k in (0, 1)] == [100, 100]
    assert {len(text) for label, text in sample if label} == {texts.LONGEST_SAMPLE}
    assert sample == texts.labelled_sample(documents.repartition(5), labels.repartition(3), 100)


def test_a_repeated_query_is_asked_once(spark):
    rows = [(0, [3, 1]), (0, [3, 1]), (1, [5, 0]), (2, [0, 1]), (2, [0, 1]), (3, None)]
    df = spark.createDataFrame(rows, "id bigint, vector array<bigint>")
    found = search.top_k(df, df.where("id = 0"), 3).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 15), (0, 2, 2, 1), (0, 3, 2, 1)]
    assert search.top_k(df.limit(0), df).count() == search.top_k(df, df.limit(0)).count() == 0


def test_empty_tables(spark, tmp_path):
    documents = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    assert language.fit(documents) is None and language.identify(documents, None).count() == 0
    assert toxicity.fit(documents, spark.createDataFrame([], "doc_id bigint, toxic int")) is None and toxicity.score(documents, None).count() == 0
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert warc.read_archives(warc.write_archives(pages, str(tmp_path / "warc"))).count() == 0
