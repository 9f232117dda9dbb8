"""Small test corpora and helpers. All text, including credentials, is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SYLLABLES = "ba ce di fo gu han jel kim lor mun né ös pa qui ra se ti vo".split()
# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = """
    Row _range _row base_failed count document epoch fingerprint group identity ids kept label lot notices offset
    position range score set shard size slot spans stratum weight word words dotted.name
""".split()


def generate_text(seed: int, n_words: int = 120) -> str:
    """Generate lines of synthetic text in which about a third of the words are English stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.33:
            return rng.choice(["the", "of", "and", "to", "in", "is"])
        return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3)))

    return "".join(
        generate_word() + ("\n" if i % 17 == 16 else " ") for i in range(n_words)
    ).strip()


def make_corpus(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang, source) tuples."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    return spark.createDataFrame(
        [(*row, row[1] and len(row[1]) or 0) for row in padded_rows], SCHEMA
    ).coalesce(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sort_rows(tuple(row) for row in df.collect())


def sort_rows(rows) -> list:
    return sorted(rows, key=repr)


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )


EDGE_CASE_DOCUMENTS = [
    (1, None, None, None),
    (2, "", "en", "web"),
    (3, " \t\r\n\x0b\x0c", "en", ""),
    (4, "one", "en", "web"),
    (5, "Two WORDS", None, "books"),
    (
        6,
        "ÉTÉ İstanbul straße no break 😀 𝔘𝔫𝔦 é 中文 \x00 \x1c it's 12345",
        "fr",
        "Ünicode",
    ),
    (7, generate_text(7), "en", "web"),
    (7, generate_text(7), "en", "web"),
    (8, generate_text(7), "en", "books"),
    (9, generate_text(9), "en", "web"),
    (9, generate_text(10), "en", "web"),
    (None, generate_text(11), "en", "web"),
    (-(2**62), generate_text(12), "de", None),
    (2**62 + 1, generate_text(13, 60_000), "en", "books"),
]
