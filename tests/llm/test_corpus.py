from marquee.llm.corpus import sample_texts
from tests.llm.support import make_corpus, collect_sorted_rows


def test_sample_size_approaches_tighter_limit_regardless_of_partitioning(spark):
    docs = make_corpus(spark, [(i, f"text {i:05d}") for i in range(3_000)])
    row_limited_sample = collect_sorted_rows(sample_texts(docs, 200, 10**6))
    byte_limited_sample = collect_sorted_rows(
        sample_texts(docs.coalesce(1), 500, 2_000)
    )
    assert 180 <= len(row_limited_sample) <= 200
    assert byte_limited_sample == row_limited_sample
