"""Fuzzy matching of strings within Levenshtein distance 2, using an equi-join on blocking keys.

Each target is split into six segments. Two edits affect at most two segments, so the rest of the
target also occurs in the probe: the prefix at the start, the suffix at the end, and the substring
between the edited segments shifted by at most one position. Hashing these substrings gives a fixed
number of keys per string regardless of length, and only strings that share two thirds of their
characters become candidate pairs.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipelake.session import get_shuffle_partitions

MAX_EDITS = 2

_NUM_SEGMENTS = 6
_EDITED_SEGMENT_PAIRS = list(combinations(range(_NUM_SEGMENTS), MAX_EDITS))
# Change in length for each of the two edited segments. Two edits within one segment are
# covered by treating both that segment and an adjacent one as edited.
_LENGTH_DELTAS = [(first, second) for first in (-1, 0, 1) for second in (-1, 0, 1)]


def find_fuzzy_matches(probe_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return all ``probe``/``target`` pairs within two ``edits``, given two single-column inputs.

    An edit inserts, deletes or substitutes one code point. There are no false negatives.
    """
    # Probes are expensive relative to their byte size, so Spark would create too few partitions.
    repartitioned_df = probe_df.toDF("probe").repartition(
        get_shuffle_partitions(probe_df.sparkSession), "probe"
    )
    candidates_df = (
        _build_blocking_keys(repartitioned_df.distinct(), "probe", _LENGTH_DELTAS)
        .join(
            _build_blocking_keys(
                target_df.toDF("target").distinct(), "target", [(0, 0)]
            ),
            "key",
        )
        .select("probe", "target")
    )
    distances_df = candidates_df.withColumn(
        "edits", F.levenshtein("probe", "target", MAX_EDITS)
    )
    return distances_df.filter(F.col("edits") >= 0).distinct()


def _build_blocking_keys(
    df: DataFrame, column: str, length_deltas: list[tuple[int, int]]
) -> DataFrame:
    """Generate one blocking key per string, pair of edited segments and pair of length deltas."""
    first_segment = F.col("first")
    second_segment = F.col("second")
    first_delta = F.col("first_growth")
    total_delta = first_delta + F.col("second_growth")
    target_length = F.col("length") - total_delta

    def slice_segments(
        start_segment: Column | int, end_segment: Column | int, offset: Column | int
    ) -> Column:
        start, end = (
            F.floor(segment * target_length / _NUM_SEGMENTS)
            for segment in (start_segment, end_segment)
        )
        return F.substring(
            column, (start + offset + 1).cast("int"), (end - start).cast("int")
        )

    blocking_key = F.xxhash64(
        target_length,
        first_segment,
        second_segment,
        slice_segments(0, first_segment, 0),
        slice_segments(first_segment + 1, second_segment, first_delta),
        slice_segments(second_segment + 1, _NUM_SEGMENTS, total_delta),
    )
    return (
        df.withColumn("length", F.length(column))
        .select(
            "*", _explode_pairs(length_deltas).alias("first_growth", "second_growth")
        )
        .filter(target_length >= 0)
        .select("*", _explode_pairs(_EDITED_SEGMENT_PAIRS).alias("first", "second"))
        .select(column, blocking_key.alias("key"))
    )


def _explode_pairs(pairs: list[tuple[int, int]]) -> Column:
    structs = ", ".join(f"struct{pair}" for pair in pairs)
    return F.inline(F.expr(f"array({structs})"))
