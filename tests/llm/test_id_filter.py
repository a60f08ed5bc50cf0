from tillroll.llm.id_filter import FILTER_BITS, marked_words, possible_matches


def test_filter_that_the_driver_reads_is_bounded(spark):
    ids = spark.range(3_000_000).withColumnRenamed("id", "doc_id")
    assert marked_words(ids).count() <= FILTER_BITS // 64


def test_keeps_all_matches_and_few_others(spark):
    docs = spark.range(-50_000, 50_000).withColumnRenamed("id", "doc_id")
    kept = {r.doc_id for r in possible_matches(docs, docs.where("doc_id % 10 = 0")).collect()}
    assert kept >= set(range(-50_000, 50_000, 10))
    assert len(kept) < 10_100


def test_no_ids_leave_nothing(spark):
    docs = spark.range(100).withColumnRenamed("id", "doc_id")
    assert possible_matches(docs, docs.where("doc_id < 0")).count() == 0
