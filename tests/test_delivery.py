"""Tests for ingesting text file deliveries and for the resulting tables and exports."""

from pathlib import Path

import pytest
from marquee.sources import tables
from marquee.sources.delivery import read_numbered_lines
from marquee.sources.store import TableStore
from tests.support import collect_sorted_rows, settings


@pytest.fixture(scope="module")
def delivery(duck, tmp_path_factory) -> str:
    """Write the sample delivery as one text file per feed and return its directory."""
    delivery_dir = tmp_path_factory.mktemp("delivery")
    feeds = duck.sql(
        "SELECT feed, list(raw_line ORDER BY line_id) FROM import_lines GROUP BY feed"
    )
    for feed, lines in feeds.fetchall():
        (delivery_dir / f"{feed}.csv").write_bytes(
            "".join(f"{line}\n" for line in lines).encode()
        )
    return str(delivery_dir)


def write_small_delivery(delivery_dir: Path, n_movies: int, **overrides: str) -> str:
    delivery_dir.mkdir(exist_ok=True)
    movies = "\n".join(f"{mid}^^^^^^^^^" for mid in range(n_movies))
    for feed, lines in (
        {"movies": movies, "ratings": "3,0,4.5,9", "tags": "3,0,slow,9"} | overrides
    ).items():
        (delivery_dir / f"{feed}.csv").write_text(lines)
    return str(delivery_dir)


def read_exported_lines(store: TableStore, table: tables.Table) -> list[str]:
    (export_dir,) = store.folders(table)
    return sorted(
        line
        for path in Path(export_dir).glob("part-*")
        for line in path.read_bytes().decode().split("\n")[:-1]
    )


def test_lines_are_numbered_in_order_across_files_and_splits(spark, tmp_path):
    lines = [f"line\r{number}" if number % 7 else "" for number in range(1, 2001)]
    for name, file_lines in (("a.csv", lines[:1500]), ("b.csv", lines[1500:])):
        (tmp_path / name).write_bytes(
            "".join(f"{line}\n" for line in file_lines).encode()
        )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        assert collect_sorted_rows(read_numbered_lines(spark, str(tmp_path))) == list(
            enumerate(lines, 1)
        )


def test_no_lines_are_lost_when_split_size_changes(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "".join(f"line {number}\n" for number in range(1, 2001))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = read_numbered_lines(spark, str(tmp_path))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1700"}):
        assert collect_sorted_rows(lines) == [
            (number, f"line {number}") for number in range(1, 2001)
        ]
