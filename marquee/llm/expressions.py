"""Column expressions over whole texts and arrays, all subquadratic in the input length."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Stop words: articles, prepositions, conjunctions and auxiliary verbs in English, German, French and Spanish.
COMMON_WORDS = """
    a an and are as at be by for from had has have in is it not of on or that the this to was were will with
    als auch auf das dem den der des die ein eine einer für im ist mit nicht sich sind und von zu
    au avec ce dans de du en est et il la le les ne par pas pour que qui sont sur un une
    al con del el es las los no para por se su una y
""".split()


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def json_literal(value: list, data_type: str) -> Column:
    """Build a large literal by sending the JVM a single JSON string, which the optimizer constant-folds."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array in O(log n) passes."""

    def scan_step(acc: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return F.transform(
            acc,
            lambda value, i: F.when(
                i >= stride, combine(F.get(acc, i - stride), value)
            ).otherwise(value),
        )

    max_power = F.floor(F.log2(F.greatest(F.size(values), F.lit(1))))
    return F.aggregate(F.sequence(F.lit(0), max_power), values, scan_step)


def range_index(key: Column, boundaries: list, data_type: str) -> Column:
    """Count the sorted `boundaries` (of SQL type `data_type`) at or below `key`, using binary search."""
    bounds = json_literal(boundaries, f"array<{data_type}>")
    strides = [2**power for power in range(len(boundaries).bit_length(), -1, -1)]
    return F.aggregate(
        F.lit(strides),
        F.lit(0),
        lambda acc, stride: F.when(
            F.get(bounds, acc + stride - 1) <= key, acc + stride
        ).otherwise(acc),
    )


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a pseudorandom number in [0, 1), so a retried task produces the same value."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / 2**53
