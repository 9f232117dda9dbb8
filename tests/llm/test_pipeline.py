from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marquee.llm import bpe, queries, secret_scan
from marquee.llm.corpus import read_documents, read_labels
from tests.llm.support import make_corpus, collect_sorted_rows


def run_stages(spark, source, output) -> list:
    corpus_pipeline.run(spark, str(source), str(output))
    *stage_outputs, tokens = (
        spark.read.parquet(f"{output}/{name}") for name, _ in corpus_pipeline.STAGES
    )
    assert all(
        df.dtypes == read_documents(spark, str(source)).dtypes for df in stage_outputs
    )
    decoded = (
        bpe.BpeVocabulary.load(queries.RANK_FILE).decode(F.col("ids")).cast("string")
    )
    assert collect_sorted_rows(tokens.select("doc_id", decoded)) == collect_sorted_rows(
        stage_outputs[-1].fillna("").select("doc_id", "text")
    )
    assert tokens.where(F.sha2(decoded, 256) != F.col("decoded_sha256")).isEmpty()
    return stage_outputs


def test_pipeline_filters_deduplicates_redacts_and_mixes(
    spark, sample_corpus, tmp_path
):
    filtered, deduplicated, redacted, mixed = run_stages(spark, sample_corpus, tmp_path)
    labels = read_labels(spark, sample_corpus)
    counts_before, counts_after = (
        Counter(row.toxic for row in df.collect())
        for df in (labels, labels.join(filtered, "doc_id"))
    )
    assert (
        counts_after[0] >= 0.98 * counts_before[0]
        and counts_after[1] <= 0.3 * counts_before[1]
    )
    assert (
        deduplicated.select("text").distinct().count()
        == deduplicated.count()
        < filtered.count()
    )

    has_secret = F.col("text").rlike(
        f"{secret_scan.ACCESS_KEY_PATTERN}|{secret_scan.LONG_HEX_PATTERN}|password=[0-9a-f]"
    )
    assert (
        deduplicated.where(has_secret).count()
        > 0
        == redacted.where(has_secret | (F.length("text") != F.col("n_chars"))).count()
    )
    assert (
        deduplicated.where(~has_secret).exceptAll(redacted).count() == 0
        and redacted.count() == deduplicated.count()
    )

    n_words = [
        sum(len(row.text.split()) for row in df.collect()) for df in (redacted, mixed)
    ]
    assert n_words[1] == pytest.approx(1.5 * n_words[0], rel=0.02)


@pytest.mark.parametrize("documents", ["odd", "empty"])
def test_pipeline_handles_edge_case_and_empty_corpora(
    spark, documents, request, tmp_path
):
    request.getfixturevalue(documents).write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(4, None), (None, 0)], "doc_id bigint, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    row_counts = [
        df.count() for df in run_stages(spark, tmp_path, tmp_path / "stages")[:3]
    ]
    assert row_counts == ([14, 10, 10] if documents == "odd" else [0, 0, 0])


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    def make_marker_stage(name: str) -> tuple:
        return name, lambda spark, docs, source: docs.withColumn(
            "text", F.concat("text", F.lit(name))
        )

    make_corpus(spark, [(1, "")]).write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [make_marker_stage("a")])
    corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/first")
    (tmp_path / "first" / "b" / "_temporary").mkdir(parents=True)

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_marker_stage, "abc")))
    resumed = corpus_pipeline.run(
        spark, str(tmp_path), f"{tmp_path}/second", resume=f"{tmp_path}/first"
    )
    assert resumed.first().text == "abc"
    assert sorted(stage_dir.name for stage_dir in (tmp_path / "second").iterdir()) == [
        "b",
        "c",
    ]
    assert (
        corpus_pipeline.run(spark, str(tmp_path), resume=f"{tmp_path}/second")
        .first()
        .text
        == "abc"
    )
    with pytest.raises(FileNotFoundError):
        corpus_pipeline.run(spark, str(tmp_path), resume=f"{tmp_path}/misspelt")
