"""Reads movie similarities from the flat serving table or the neighbour lists published by training."""

from pyspark.sql import DataFrame

from marquee.operators.ranking import nest_entries, sort_lists, explode_lists
from marquee.sources import tables
from marquee.sources.store import TableStore
from marquee.sources.tables import Table


def resolve_neighbour_table(trained: bool) -> Table:
    """Return the table selected by a job's `trained` option."""
    return tables.NEIGHBOUR_LISTS if trained else tables.NEIGHBOURS


def read_neighbours(store: TableStore, trained: bool = False) -> DataFrame:
    """Read similarities as `(mid, rid, r)` rows. Trained lists are sorted first, and their rows include `rank`."""
    neighbours = store.read(resolve_neighbour_table(trained))
    return explode_lists(sort_lists(neighbours)) if trained else neighbours


def to_neighbour_lists(neighbours: DataFrame) -> DataFrame:
    """Convert rows from either table to one list per movie, sorted by descending similarity."""
    return (
        sort_lists(neighbours)
        if "recs" in neighbours.columns
        else nest_entries(neighbours, "mid")
    )
