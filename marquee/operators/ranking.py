"""Operators for ranked lists, in flat and nested form.

*Entries* are rows `(key, rid, r)`: a recommended movie and its score. A *list* is one row
`(key, recs)` that nests a key's entries by descending score. Ties are always broken by ascending movie id.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of movies the site shows on a shelf and on a full page.
SHELF_SIZE = 6
PAGE_SIZE = 100


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows per key, with their `rank`.

    Spark limits every input partition to `k` rows per key before the shuffle, so a hot key is cheap.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def top_overall(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top `k` rows of the whole DataFrame, with their `rank`."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))
    )


def nest_entries(entries: DataFrame, *keys: str) -> DataFrame:
    """Nest entries into one sorted list per key. A key without entries has no row."""
    cost_entries = F.collect_list(F.struct((-F.col("r")).alias("cost"), "rid"))
    return entries.groupBy(*keys).agg(_sort_by_cost(cost_entries).alias("recs"))


def top_k_entries(entries: DataFrame, key: str, k: int) -> DataFrame:
    """Return the top `k` entries per key. An existing `rank` column is reused to avoid a sort."""
    if "rank" in entries.columns:
        return entries.where(F.col("rank") <= k)
    return top_per_key(entries, [key], [F.desc("r"), "rid"], k)


def top_k_lists(entries: DataFrame, key: str, k: int) -> DataFrame:
    """Return one list per key, containing its top `k` entries."""
    return nest_entries(top_k_entries(entries, key, k), key)


def sort_by_score(recs: Column | str) -> Column:
    """Sort an array of entries by descending score, then by movie id."""
    return _sort_by_cost(
        F.transform(
            recs,
            lambda entry: F.struct((-entry.r).alias("cost"), entry.rid.alias("rid")),
        )
    )


def sort_lists(lists: DataFrame) -> DataFrame:
    """Sort each stored list by score. Filters and joins on the key still run first, so unused lists aren't sorted."""
    return lists.withColumn("recs", sort_by_score("recs"))


def _sort_by_cost(cost_entries: Column) -> Column:
    return F.transform(
        F.sort_array(cost_entries),
        lambda entry: F.struct(entry.rid.alias("rid"), (-entry.cost).alias("r")),
    )


def first(items: Column | str, n: Column | int) -> Column:
    """Return the first `n` elements of an array, or all of them if it is shorter."""
    return F.slice(items, 1, F.least(F.lit(n), F.array_size(items)))


def array_or_empty(items: Column | str) -> Column:
    """Coalesce a null array to an empty array."""
    return F.coalesce(items, F.array())


def take_excluding_self(recs: Column | str, id_column: str, n: Column | int) -> Column:
    """Return the first `n` entries of a list, excluding the movie in `id_column`."""
    return first(F.filter(recs, lambda entry: entry.rid != F.col(id_column)), n)


def explode_lists(
    lists: DataFrame, n: Column | int | None = None, keep_empty: bool = False
) -> DataFrame:
    """Explode the first `n` entries of each list into rows with `rank`, `rid` and `r`, keeping the other columns.

    With `keep_empty`, an empty list produces one row with rank 0 and null `rid` and `r`.
    """
    recs = F.col("recs") if n is None else first("recs", n)
    explode_fn = F.posexplode_outer if keep_empty else F.posexplode
    other_columns = [column for column in lists.columns if column != "recs"]
    entries = lists.select(*other_columns, explode_fn(recs).alias("place", "entry"))
    return entries.selectExpr(
        *other_columns, "coalesce(place + 1, 0) AS rank", "entry.rid", "entry.r"
    )
