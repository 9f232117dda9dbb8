"""Check that every corpus job returns one row per document, even when text, IDs or labels are missing."""

import inspect

import pytest

from marquee.llm import queries
from tests.llm.support import make_corpus, collect_sorted_rows

JOBS = [
    job
    for _, job in inspect.getmembers(queries, inspect.isfunction)
    if job.__module__ == queries.__name__
    and list(inspect.signature(job).parameters) == ["spark", "source"]
]


@pytest.fixture(scope="module")
def wordless(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("wordless")
    make_corpus(spark, [(None, None, None, None), (1, "", None, None)]).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels = spark.createDataFrame(
        [(None, None, None), (1, 1, 1)], "doc_id bigint, quality int, toxic int"
    )
    labels.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_returns_one_row_per_document_for_null_or_empty_text(spark, wordless, job):
    assert [row[0] for row in collect_sorted_rows(job(spark, wordless))] == [1, None]
