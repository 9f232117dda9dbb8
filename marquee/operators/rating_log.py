"""Format, extract and parse rating events in the web server log. All operators also support streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import shortest_decimal, unpadded
from marquee.operators.feeds import parse_rating_fields, with_parsed_columns

# A rating is logged as this marker and `uid|mid|score|ts`, after the logger's own line prefix.
RATING_MARKER = "MOVIE_RATING_PREFIX:"
SEQUENCE_PREFIX = r"^seq=(-?[0-9]+) "
# Lines without a `seq` prefix are numbered from this offset, well above any explicit sequence number.
FIRST_GENERATED_SEQ = 10**18


def message() -> Column:
    """Build the log message for a rating event."""
    return F.concat(
        F.lit(RATING_MARKER),
        F.concat_ws("|", "uid", "mid", shortest_decimal(F.col("score")), "ts"),
    )


def format_log_lines(events: DataFrame) -> DataFrame:
    """Format each event as a `raw_line`: a `seq` prefix followed by the log message."""
    return events.select(
        F.concat(F.lit("seq="), "seq", F.lit(" "), message()).alias("raw_line")
    )


def parse_seq_prefix() -> Column:
    """Parse `seq` from the prefix of `raw_line`, or return null if there is none."""
    return F.regexp_extract("raw_line", SEQUENCE_PREFIX, 1).try_cast("bigint")


def with_seq(lines: DataFrame, n_lines_read: int) -> DataFrame:
    """Assign each log line a `seq`, parsed from its prefix or else generated from `line_id` and `n_lines_read`."""
    generated_seq = F.col("line_id") + (FIRST_GENERATED_SEQ + n_lines_read)
    return lines.select(
        F.coalesce(parse_seq_prefix(), generated_seq).alias("seq"), "raw_line"
    )


def extract_payloads(lines: DataFrame) -> DataFrame:
    """Extract the unvalidated `payload`, up to any next marker, from lines with a marker after the first character."""
    rating_lines = lines.where(F.substr("raw_line", F.lit(2)).contains(RATING_MARKER))
    return rating_lines.select(
        "seq",
        unpadded(F.split_part("raw_line", F.lit(RATING_MARKER), F.lit(2))).alias(
            "payload"
        ),
    )


def parse(payloads: DataFrame, exponents: bool = False) -> DataFrame:
    """Parse each payload into `uid`, `mid`, `score` and `ts`, and add an `is_valid` flag.

    With `exponents`, scores may use scientific notation, which `message` emits for very small and large values.
    """
    field_exprs = parse_rating_fields("fields", exponents)
    is_valid = F.expr(
        " AND ".join(
            [
                f"n_fields = {len(field_exprs)}",
                *(f"{name} IS NOT NULL" for name in field_exprs),
            ]
        )
    )
    split_payloads = payloads.withColumn("fields", F.split("payload", r"\|"))
    parsed = with_parsed_columns(
        split_payloads, field_exprs | {"n_fields": F.size("fields")}
    )
    return parsed.withColumn("is_valid", is_valid).drop("fields", "n_fields")


def select_valid_events(parsed: DataFrame) -> DataFrame:
    """Select the valid rating events from parsed payloads."""
    return parsed.where("is_valid").select("seq", "uid", "mid", "score", "ts")
