"""Enrich the movie catalogue with tags, average scores and similar movies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.changes import overtaking
from marquee.operators.joins import semi_join, skew_join
from marquee.operators.ranking import (
    SHELF_SIZE,
    top_k_entries,
    array_or_empty,
    nest_entries,
)

TAG_SEPARATOR = "|"


def distinct_tags(tags: DataFrame) -> DataFrame:
    """Return each movie's tags, deduplicated by exact match."""
    return tags.select("mid", "tag").dropna().distinct()


def tags_per_movie(tags: DataFrame) -> DataFrame:
    """Concatenate each tagged movie's distinct tags into one string, in code point order.

    Deduplication runs first and shuffles on both movie and tag, so a movie's task receives only distinct tags.
    """
    tag_text = F.array_join(F.sort_array(F.collect_list("tag")), TAG_SEPARATOR)
    return distinct_tags(tags).groupBy("mid").agg(tag_text.alias("tags"))


def build_search_documents(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Build a search document for each movie, with its `tags` string (null if it has no tags)."""
    return movies.join(tags_per_movie(tags), "mid", "left")


def append_to_documents(
    documents: DataFrame, new_tags: DataFrame, applied_tags: DataFrame
) -> DataFrame:
    """Return the documents updated by `new_tags`, merged with `applied_tags` in `seq` order, keeping duplicates.

    Tags that were applied out of order are removed from the end of the string and re-appended. If the
    string no longer ends with them, it has since been rebuilt, and the new tags are simply appended.
    """

    def collect_tags(tags: DataFrame, output_col: str) -> DataFrame:
        return tags.groupBy("mid").agg(
            F.sort_array(F.collect_list(F.struct("seq", "tag"))).alias(output_col)
        )

    out_of_order_tags = collect_tags(overtaking(applied_tags, new_tags, "mid"), "early")
    affected_docs = documents.join(
        collect_tags(new_tags, "added").join(out_of_order_tags, "mid", "left"), "mid"
    )
    suffix = F.concat(F.lit(TAG_SEPARATOR), F.array_join("early.tag", TAG_SEPARATOR))
    prefix_length = F.length("tags") - F.length(suffix)
    sorted_tags = F.sort_array(F.concat("added", "early")).getField("tag")
    reordered = F.concat_ws(
        TAG_SEPARATOR,
        F.when(prefix_length >= 0, F.left("tags", prefix_length)),
        sorted_tags,
    )
    has_suffix = F.concat(F.lit(TAG_SEPARATOR), "tags").endswith(suffix)
    tag_text = F.when(has_suffix, reordered).otherwise(
        F.concat_ws(TAG_SEPARATOR, "tags", "added.tag")
    )
    return affected_docs.withColumn("tags", tag_text).drop("added", "early")


def build_movie_records(movies: DataFrame, averages: DataFrame) -> DataFrame:
    """Add `avg_score` to every movie, defaulting to 0, which is what the site shows for unrated movies."""
    joined = movies.join(averages.select("mid", "avg_score"), "mid", "left")
    return joined.withColumn("avg_score", F.coalesce("avg_score", F.lit(0.0)))


def with_details(
    entries: DataFrame, records: DataFrame, movie_col: str = "mid"
) -> DataFrame:
    """Add `title` and `avg_score` for the movie in `movie_col`, dropping movies that aren't in the catalogue."""
    return skew_join(
        entries,
        records.select(F.col("mid").alias(movie_col), "title", "avg_score"),
        movie_col,
    )


def build_detail_pages(
    records: DataFrame,
    tags: DataFrame,
    neighbours: DataFrame,
    n_similar: int = SHELF_SIZE,
) -> DataFrame:
    """Return each movie record with all its tags and the ids of its nearest neighbours still in the catalogue."""
    tag_counts = (
        tags.where("tag IS NOT NULL")
        .groupBy("mid", "tag")
        .agg(F.count("*").cast("int").alias("n"))
    )
    repeated_tags = F.transform(
        F.sort_array(F.collect_list(F.struct("tag", "n"))),
        lambda entry: F.array_repeat(entry.tag, entry.n),
    )
    tag_lists = tag_counts.groupBy("mid").agg(
        F.flatten(repeated_tags).alias("tag_list")
    )
    top_neighbours = top_k_entries(neighbours, "mid", n_similar)
    similar_movies = nest_entries(
        semi_join(top_neighbours, records.select(F.col("mid").alias("rid")), "rid"),
        "mid",
    )
    return (
        records.join(tag_lists, "mid", "left")
        .join(similar_movies, "mid", "left")
        .select(
            *records.columns,
            array_or_empty("tag_list").alias("tag_list"),
            array_or_empty("recs.rid").alias("similar_ids")
        )
    )
