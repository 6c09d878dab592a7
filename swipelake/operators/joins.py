"""Skew-tolerant lookup joins and null-safe joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from swipelake.functions.conditions import all_of, is_in_values
from swipelake.session import checkpoint_and_measure

BROADCAST_SETTING = "spark.swipelake.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Keys outside the 500 most frequent hold under 0.2% of the rows each and need no salting.
_MAX_HOT_KEYS = 500
_HOT_KEY_SAMPLE_FRACTION = 0.01
_SALT_BUCKETS = 512
# Maximum number of keys to inline in the query plan as a filter.
_MAX_FILTER_KEYS = 500


class Lookup:
    """A checkpointed table with one row per key that picks a join strategy based on its size.

    It is broadcast if its estimated size is within ``spark.swipelake.broadcastBytes``. Otherwise
    it uses a shuffle join and salts the other side's hot keys. Hot keys are detected by sampling
    that side, unless ``load`` names a lookup column that indicates each key's frequency.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], load: str | None = None):
        self.keys = list(keys)
        self.load = load
        self.rows, metrics = checkpoint_and_measure(
            rows, row_count=F.count("*"), size=F.sum(_estimate_row_bytes(rows.schema))
        )
        self.row_count = metrics["row_count"]
        limit = int(
            rows.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
        )
        self.fits_broadcast = (metrics["size"] or 0) <= limit

    def join(self, facts: DataFrame, how: str = "left", **aliases: str) -> DataFrame:
        """Join ``facts`` to the lookup with an inner, left, left_semi or left_anti join.

        ``aliases`` renames lookup columns for this join. Null keys never match.
        """
        lookup = self.rows.toDF(
            *(aliases.get(name, name) for name in self.rows.columns)
        )
        keys = [aliases.get(key, key) for key in self.keys]
        if self.fits_broadcast:
            return facts.join(F.broadcast(lookup), keys, how)

        is_hot = F.xxhash64(*keys).isin(self._hot_key_hashes(facts, keys))
        # Salting by partition ID spreads even identical rows and is stable across task retries.
        fact_salt = F.when(is_hot, F.spark_partition_id() % _SALT_BUCKETS).otherwise(0)
        lookup_salt = F.explode(
            F.sequence(F.lit(0), F.when(is_hot, _SALT_BUCKETS - 1).otherwise(0))
        )
        salted = lookup.withColumn("_salt", lookup_salt).hint("merge")
        return (
            facts.withColumn("_salt", fact_salt)
            .join(salted, [*keys, "_salt"], how)
            .drop("_salt")
        )

    def join_unique(self, facts: DataFrame, how: str = "left") -> DataFrame:
        """Join ``facts`` with unique keys to the lookup, without salting or sorting."""
        lookup = (
            F.broadcast(self.rows)
            if self.fits_broadcast
            else self.rows.hint("shuffle_hash")
        )
        return facts.join(lookup, self.keys, how)

    def narrowed_to(self, facts: DataFrame) -> "Lookup":
        """Return the lookup, filtered to the keys in ``facts`` if it is too large to broadcast.

        The extra scan pays off when few keys are referenced, as with the jobs in a large ledger.
        """
        if self.fits_broadcast:
            return self
        fact_keys = facts.select(*self.keys).distinct()
        return Lookup(
            self.rows.join(fact_keys, self.keys, "left_semi"), self.keys, self.load
        )

    def select_from(self, facts: DataFrame) -> DataFrame:
        """Return the rows of ``facts`` whose key is in the lookup. Requires a single-column key.

        Small key sets are pushed down as a filter, so the scan can skip files with no matching key.
        """
        (key,) = self.keys
        if self.row_count > _MAX_FILTER_KEYS:
            return (
                self.narrowed_to(facts).join(facts, "left_semi").select(*facts.columns)
            )
        return facts.filter(
            is_in_values(key, [row[key] for row in self.rows.collect()])
        )

    def _hot_key_hashes(self, facts: DataFrame, keys: Sequence[str]) -> list[int]:
        """Return hashes of the most frequent keys. These affect partitioning, not join results."""
        if self.load:
            key_counts = self.rows.select(F.xxhash64(*self.keys), self.load)
        else:
            sample = facts.select(*keys).sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
            key_counts = sample.groupBy(F.xxhash64(*keys)).count()
        hot_keys = (
            key_counts.toDF("key", "load").orderBy(F.desc("load")).limit(_MAX_HOT_KEYS)
        )
        return [row.key for row in hot_keys.collect()]


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    load: str | None = None,
) -> DataFrame:
    """Join potentially skewed ``facts`` to a table with one row per key. See ``Lookup``."""
    return Lookup(lookup, keys, load).join(facts, how)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner and left-sided joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's size in a hash table: fixed overhead plus its variable-length values."""
    size = F.lit(32 + 16 * len(schema)).cast("long")
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size += 4 * F.coalesce(F.octet_length(F.to_json(field.name)), F.lit(0))
    return size
