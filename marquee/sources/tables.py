"""Definitions of all tables that the jobs read or write. Schemas are explicit and never inferred."""

from dataclasses import dataclass, replace
from functools import partial
from typing import Self


@dataclass(frozen=True)
class Table:
    """The name, schema and layout of a table.

    Attributes:
        name: File or directory name within a store.
        schema: DDL column definitions, separated by a comma and a space.
        key: Key columns for lookups and upserts. Keys need not be unique.
        grouped: Whether many rows share each key, so that an update has far fewer keys than rows.
        order: Sort columns within each file, if different from the key.
        ranged: Whether files are range-partitioned on the sort columns, so that lookups can skip files.
        row_group_mb: Row group size, which determines data-skipping granularity and reader memory use.
        long_rows: Whether a few rows can fill a row group, so that writers must check its size after every row.
        format: Any Spark file format; `text` for a table of lines.
        starts_empty: Whether reading the table before its first write returns no rows instead of failing.
        followed: Whether the table is a streaming source, which requires stable file paths.
        mirror: Name of an optional copy with the key columns reversed, for lookups by the last key column.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    grouped: bool = False
    order: tuple[str, ...] = ()
    ranged: bool = False
    row_group_mb: int = 32
    long_rows: bool = False
    format: str = "parquet"
    starts_empty: bool = False
    followed: bool = False
    mirror: str | None = None

    @property
    def columns(self) -> dict[str, str]:
        """A mapping of column names to data types."""
        return dict(definition.split() for definition in self.schema.split(", "))

    def mirrored(self) -> Self:
        """Return the definition of this table's mirror."""
        return replace(self, name=self.mirror, key=self.key[::-1], mirror=None)


MOVIE_FIELDS = (
    "title",
    "descri",
    "timelong",
    "issue",
    "shoot",
    "lang",
    "genres",
    "actors",
    "directors",
)

_MOVIE_SCHEMA = "mid bigint, " + ", ".join(f"{field} string" for field in MOVIE_FIELDS)
_RATING_SCHEMA = "uid bigint, mid bigint, score double, ts bigint"
_TAG_SCHEMA = "uid bigint, mid bigint, tag string, ts bigint"
_RECS_SCHEMA = "recs array<struct<rid:bigint,r:double>>"

# Core site data.
MOVIES = Table("movies", _MOVIE_SCHEMA, key=("mid",), ranged=True)
RATINGS = Table(
    "ratings",
    _RATING_SCHEMA,
    key=("uid", "mid"),
    ranged=True,
    mirror="ratings_by_movie",
)
RATINGS_BY_MOVIE = RATINGS.mirrored()
TAGS = Table(
    "user_tags",
    _TAG_SCHEMA,
    key=("mid", "uid"),
    ranged=True,
    mirror="user_tags_by_user",
)
TAGS_BY_USER = TAGS.mirrored()
USERS = Table(
    "site_users",
    "username string, uid bigint, is_first boolean, ts bigint, pref_genres array<string>",
    key=("username",),
)

# Raw inputs: batch imports, logs, events, requests and changes.
IMPORT_LINES = Table("import_lines", "line_id bigint, feed string, raw_line string")
APP_LOG = Table("app_log", "seq bigint, raw_line string", followed=True)
LOG_FILES = Table("server_log", "raw_line string", format="text", followed=True)
RATING_PAYLOADS = Table("rating_payloads", "seq bigint, payload string", followed=True)
RATING_EVENTS = Table("rating_events", f"seq bigint, {_RATING_SCHEMA}", followed=True)
REQUESTS = Table(
    "site_requests",
    "request_id bigint, ts bigint, endpoint string, username string, mid bigint, num int, query_text string",
)
CHANGES = Table(
    "site_changes",
    "seq bigint, ts bigint, kind string, username string, uid bigint, mid bigint, detail string",
    followed=True,
)

# Quarantine tables for rejected input.
REJECTED_LINES = Table(
    "rejected_lines", "line_id bigint, feed string, reason string, raw_line string"
)
REFUSED_LINES = replace(REJECTED_LINES, name="refused_delivery_lines")
REJECTED_RATING_LINES = replace(REJECTED_LINES, name="rejected_rating_lines")
REJECTED_TAG_LINES = replace(REJECTED_LINES, name="rejected_tag_lines")
REJECTED_PAYLOADS = Table(
    "rejected_payloads", RATING_PAYLOADS.schema, starts_empty=True
)
REJECTED_EVENTS = Table("rejected_events", RATING_EVENTS.schema, starts_empty=True)
REJECTED_CHANGES = Table("rejected_changes", CHANGES.schema, starts_empty=True)

# Text exports.
MOVIE_ID_EXPORT = Table("movie_ids", "raw_line string", format="text")
LISTED_TAG_EXPORT = Table("listed_tags", "raw_line string", format="text")

# Statistics.
REFRESHED_DELIVERY = Table("refreshed_delivery", "signature string")
TABLE_SIZES = Table("table_sizes", "table_name string, n_rows bigint")
PUBLISHED_SIZES = replace(TABLE_SIZES, name="published_sizes")
RATING_COUNTS = Table("rating_counts", "mid bigint, n_ratings bigint", key=("mid",))
MONTHLY_COUNTS = Table(
    "monthly_rating_counts",
    "year_month int, mid bigint, n_ratings bigint",
    key=("mid", "year_month"),
)
AVERAGE_SCORES = Table(
    "average_scores", "mid bigint, avg_score double, n_scores bigint", key=("mid",)
)
MOVIE_TOTALS = Table(
    "movie_totals",
    "mid bigint, n_ratings bigint, n_scores bigint, score_sum double, avg_score double",
    key=("mid",),
)
GENRE_LISTS = Table("genre_top_movies", f"genre string, {_RECS_SCHEMA}", key=("genre",))

# Matrix factorization model and its recommendation lists.
USER_FACTORS = Table("user_factors", "uid bigint, features array<double>", key=("uid",))
MOVIE_FACTORS = Table(
    "movie_factors", "mid bigint, features array<double>", key=("mid",)
)
MODEL_SIZE = Table("model_size", "n_factors int")
MODEL_TRIALS = Table(
    "model_trials",
    "n_factors int, reg double, n_rows bigint, n_test bigint, n_scored bigint, rmse double, is_best boolean",
)
HOLDOUT_ERROR = Table("holdout_error", "n_test bigint, n_unscored bigint, rmse double")
USER_LISTS = Table("user_lists", f"uid bigint, {_RECS_SCHEMA}", key=("uid",))
NEIGHBOURS = Table("movie_neighbours", "mid bigint, rid bigint, r double", key=("mid",))
NEIGHBOUR_LISTS = Table(
    "neighbour_lists",
    f"mid bigint, {_RECS_SCHEMA}",
    key=("mid",),
    row_group_mb=4,
    long_rows=True,
)

# Content similarity, stored per genre profile rather than per movie because many movies share a profile.
MOVIE_PROFILES = Table("movie_profiles", "mid bigint, profile bigint", key=("mid",))
PROFILE_LISTS = Table(
    "profile_lists",
    f"profile bigint, {_RECS_SCHEMA}",
    key=("profile",),
    row_group_mb=4,
    long_rows=True,
)

# Search.
SEARCH_DOCUMENTS = Table(
    "search_documents", f"{_MOVIE_SCHEMA}, tags string", key=("mid",), row_group_mb=4
)
POSTINGS = Table(
    "search_postings",
    "field string, term string, mid bigint, tf bigint, dl bigint",
    key=("mid", "field"),
    grouped=True,
    order=("field", "term"),
)

# Streaming state. Row groups are small because each micro-batch looks up its keys here.
_state_table = partial(Table, ranged=True, row_group_mb=1, starts_empty=True)
RECEIVED_EVENTS = _state_table("received_events", RATING_EVENTS.schema, key=("uid",))
RECEIVED_CHANGES = _state_table("received_changes", CHANGES.schema, key=("username",))
QUEUES = _state_table(
    "recent_ratings",
    "uid bigint, events array<struct<ts:bigint,seq:bigint,mid:bigint,score:double>>",
    key=("uid",),
)
RELAYED_QUEUES = replace(QUEUES, name="relayed_recent_ratings")
LIVE_LISTS = _state_table("live_lists", f"uid bigint, {_RECS_SCHEMA}", key=("uid",))
PAIR_UPDATES = _state_table(
    "pair_updates",
    "uid bigint, mid bigint, last struct<ts:bigint,seq:bigint,score:double>, "
    "first_ts bigint, n_events bigint, is_new boolean",
    key=("uid", "mid"),
)
LOG_PROGRESS = Table("log_progress", "n_lines bigint", starts_empty=True)

# Change events already applied to each table.
APPENDED_TAGS = _state_table("appended_tags", CHANGES.schema, key=("mid",))
DOCUMENTED_TAGS = _state_table("documented_tags", CHANGES.schema, key=("mid",))
APPLIED_REGISTRATIONS = _state_table(
    "applied_registrations", CHANGES.schema, key=("username",)
)
APPLIED_CHOICES = _state_table("applied_choices", CHANGES.schema, key=("username",))

# Accounts and pages.
REGISTRATIONS = Table(
    "registrations",
    "seq bigint, username string, status string, uid bigint, uid_clash boolean, ts bigint",
    key=("seq",),
    starts_empty=True,
)
HOME_PAGES = Table(
    "home_pages",
    "username string, slots array<struct<shelf:string,rank:int,mid:bigint,title:string>>",
    key=("username",),
)
MOVIE_PAGES = Table(
    "movie_pages",
    f"{_MOVIE_SCHEMA}, avg_score double, tag_list array<string>, similar_ids array<bigint>",
    key=("mid",),
)
