"""Parse raw feed lines into typed rows.

Each parser keeps every line and adds the parsed fields and a `reason` column, which is null for valid
lines and otherwise `blank`, `field_count` or `bad_number`.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import parse_decimal, parse_integer, unpadded, unquoted
from marquee.operators.joins import semi_join, union_all
from marquee.sources.tables import MOVIE_FIELDS


def parse_movies(lines: DataFrame) -> DataFrame:
    """Parse lines of ten `^`-separated fields: the movie id and nine text fields."""
    text_cols = {
        name: unpadded(F.get("fields", position))
        for position, name in enumerate(MOVIE_FIELDS, 1)
    }
    numeric_cols = {"mid": parse_integer(F.get("fields", 0))}
    return _parse(
        lines, r"\^", F.size("fields") == 1 + len(MOVIE_FIELDS), numeric_cols, text_cols
    )


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Parse lines of the form `uid,mid,score,ts`."""
    return _parse(lines, ",", F.size("fields") == 4, parse_rating_fields("fields"), {})


def parse_tags(lines: DataFrame) -> DataFrame:
    """Parse lines of the form `uid,mid,tag,ts`. The tag may contain commas whether or not it is quoted."""
    n_fields = F.size("fields")
    numeric_cols = {
        "uid": parse_integer(F.get("fields", 0)),
        "mid": parse_integer(F.get("fields", 1)),
        "ts": parse_integer(F.get("fields", n_fields - 1)),
    }
    tag = unpadded(
        F.array_join(F.slice("fields", 3, F.greatest(n_fields - 3, F.lit(0))), ",")
    )
    return _parse(lines, ",", n_fields >= 4, numeric_cols, {"tag": tag}).withColumn(
        "tag", unquoted(F.col("tag"))
    )


def parse_rating_fields(fields_col: str, exponents: bool = False) -> dict[str, Column]:
    """Parse the four rating fields from a string array column. Malformed values become null."""
    parse_score = partial(parse_decimal, exponents=exponents)
    parsers = {
        "uid": parse_integer,
        "mid": parse_integer,
        "score": parse_score,
        "ts": parse_integer,
    }
    return {
        name: parse(F.get(fields_col, position))
        for position, (name, parse) in enumerate(parsers.items())
    }


def with_parsed_columns(lines: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add the columns so that they are evaluated once. With a plain projection, a filter would re-parse each line."""
    return lines.select(
        "*",
        F.inline(
            F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def _parse(
    lines: DataFrame,
    separator: str,
    has_valid_field_count: Column,
    numeric_cols: dict[str, Column],
    text_cols: dict[str, Column],
) -> DataFrame:
    format_error = F.when(unpadded("raw_line") == "", "blank").otherwise("field_count")
    has_invalid_number = F.expr(" OR ".join(f"{name} IS NULL" for name in numeric_cols))
    reason = F.when(~F.col("count_fits"), format_error).when(
        has_invalid_number, "bad_number"
    )
    split_lines = lines.withColumn("fields", F.split("raw_line", separator))
    parsed = with_parsed_columns(
        split_lines, numeric_cols | {"count_fits": has_valid_field_count}
    )
    return parsed.withColumns(text_cols | {"reason": reason}).drop(
        "fields", "count_fits"
    )


def select_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the typed rows for valid lines, including their `line_id`."""
    return parsed.where("reason IS NULL").drop("raw_line", "reason")


def rejected_lines(**parsed_by_feed: DataFrame) -> DataFrame:
    """Return the invalid raw lines from the given feeds, with their feed name and rejection reason."""
    return union_all(
        *(
            parsed.where("reason IS NOT NULL").select(
                "line_id", F.lit(feed).alias("feed"), "reason", "raw_line"
            )
            for feed, parsed in parsed_by_feed.items()
        )
    )


def deduplicate_movies(movies: DataFrame) -> DataFrame:
    """Deduplicate movies by id, keeping the row with the highest `line_id`."""
    latest = F.max_by(F.struct(*MOVIE_FIELDS), "line_id")
    return movies.groupBy("mid").agg(latest.alias("movie")).select("mid", "movie.*")


def parse_leading_ids(movie_lines: DataFrame) -> DataFrame:
    """Extract the id from each catalogue line that starts with one, even if the rest of the line is invalid."""
    mid = parse_integer(F.substring_index("raw_line", "^", 1))
    return movie_lines.select("line_id", mid.alias("mid")).dropna()


def parse_id_lists(id_lines: DataFrame) -> DataFrame:
    """Parse lines of comma-separated movie ids, skipping values that aren't integers."""
    raw_ids = id_lines.select(F.explode(F.split("raw_line", ",")).alias("piece"))
    return raw_ids.select(parse_integer(F.col("piece")).alias("mid")).dropna()


def filter_lines_by_movie(lines: DataFrame, movie_ids: DataFrame) -> DataFrame:
    """Return the tag or rating lines whose second field is in `movie_ids`."""
    mid = parse_integer(F.get(F.split("raw_line", ",", 3), 1))
    return semi_join(
        lines.select("line_id", mid.alias("mid"), "raw_line"), movie_ids, "mid"
    )
