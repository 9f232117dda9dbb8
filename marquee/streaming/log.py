"""Streaming jobs that extract ratings from the web server log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from marquee.operators import rating_log
from marquee.operators.joins import union_all
from marquee.sources import tables
from marquee.sources.store import TableStore
from marquee.streaming.runner import CATCH_UP, Intake, Outlet, run, with_quarantine

# Projections for sinks that expect messages rather than rows.
MESSAGE_COLUMNS = {
    "kafka": ["string(seq) AS key", "payload AS value"],
    "text": ["payload AS value"],
}


def relay_rating_log(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    intake: Intake = CATCH_UP,
    outlet: Outlet | None = None,
) -> DataFrame:
    """Forward the payload of every rating log line to a table that downstream streams can read.

    If `outlet` is given, also write the payloads to that sink.
    """
    store = TableStore(spark, output)
    run(
        store,
        intake,
        **build_relay_writers(TableStore(spark, source), store, intake, outlet)
    )
    return store.read(tables.RATING_PAYLOADS)


def parse_rating_log(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    intake: Intake = CATCH_UP,
) -> DataFrame:
    """Append ratings parsed from the log to the event table and quarantine malformed payloads.

    Returns one row per rating line, with null rating fields for quarantined lines.
    """
    store = TableStore(spark, output)
    store.seed(tables.RATING_EVENTS)
    process_batch = with_quarantine(
        lambda events, step: step.append(tables.RATING_EVENTS, events)
    )
    run(
        store,
        intake,
        parsed_log=intake.each_payload_batch(
            TableStore(spark, source), store, process_batch
        ),
    )
    rows = union_all(
        store.read(tables.RATING_EVENTS),
        store.read(tables.REJECTED_PAYLOADS),
        fill_missing=True,
    )
    return rows.select(
        "seq", F.isnotnull("uid").alias("is_valid"), "uid", "mid", "score", "ts"
    )


def build_relay_writers(
    site: TableStore, store: TableStore, intake: Intake, outlet: Outlet | None
) -> dict[str, DataStreamWriter]:
    """Build writers that relay payloads from the log in `site` to `store`, and then to the optional sink."""

    def append_payloads(lines: DataFrame, step: TableStore) -> None:
        step.append(tables.RATING_PAYLOADS, rating_log.extract_payloads(lines))

    store.seed(tables.RATING_PAYLOADS)
    writers = {"relay": intake.each_log_batch(site, store, append_payloads)}
    if outlet:
        messages = store.stream(tables.RATING_PAYLOADS).selectExpr(
            *MESSAGE_COLUMNS.get(outlet.format, ["*"])
        )
        writers["outlet"] = messages.writeStream.format(outlet.format).options(
            **outlet.options
        )
    return writers
