from edgewarden.llm import sieve as sieving
from edgewarden.llm.sieve import split_by_bloom_filter


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates, unmatched = split_by_bloom_filter(
        spark.range(100_000), spark.range(0, 100_000, 10), ["id"]
    )
    assert unmatched.filter("id % 10 = 0").isEmpty()
    assert 10_000 <= candidates.count() == 100_000 - unmatched.count() < 10_100


def test_saturated_bloom_filter_passes_all_rows(spark, monkeypatch):
    monkeypatch.setattr(sieving, "_CELLS", 2)
    assert split_by_bloom_filter(
        spark.range(5000), spark.range(2000), ["id"]
    ).others.isEmpty()
