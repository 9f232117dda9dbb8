"""Tests for the CLI and checkpoint directory resolution."""

from types import SimpleNamespace

import pytest

from marquee import cli
from marquee.plans import statistics_sql
from marquee.session import get_checkpoint_dir
from marquee.sources import tables
from marquee.sources.store import TableStore
from marquee.streaming import log_sql
from tests.support import assert_matches_sql


def test_batch_job_saves_result(spark, site, duck, tmp_path):
    cli.main(["rating_counts", "--source", site, "--save", str(tmp_path / "counts")])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "counts")), duck, statistics_sql.RATING_COUNTS
    )


def test_length_option_sets_page_size(spark, site, duck, tmp_path):
    cli.main(
        [
            "hot_movies",
            "--source",
            site,
            "--length",
            "3",
            "--save",
            str(tmp_path / "page"),
        ]
    )
    top_three_sql = f"FROM ({statistics_sql.HOT_MOVIES}) WHERE rank <= 3"
    assert_matches_sql(spark.read.parquet(str(tmp_path / "page")), duck, top_three_sql)


def test_once_option_processes_stream_backlog(spark, site, duck, tmp_path, capsys):
    options = "--once", "--max-files", "1", "--outlet", "orc", f"path={tmp_path}/outlet"
    cli.main(
        ["relay_rating_log", "--source", site, "--output", str(tmp_path), *options]
    )
    assert_matches_sql(
        spark.read.orc(f"{tmp_path}/outlet"), duck, log_sql.RELAYED_PAYLOADS
    )
    assert "payload" in capsys.readouterr().out
    assert_matches_sql(
        TableStore(spark, str(tmp_path)).read(tables.RATING_PAYLOADS),
        duck,
        log_sql.RELAYED_PAYLOADS,
    )


def test_cluster_requires_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=sc, conf={}))
