"""Key salting for skewed joins and aggregations, where a few hot keys hold most of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, struct, xxhash64
from pyspark.sql.types import DataType

from linkrank.plans.settings import shuffle_partitions
from linkrank.plans.storage import materialize_with_metrics

HOT_KEY_ROWS_SETTING = "spark.linkrank.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 25_000

BROADCAST_ROWS_SETTING = "spark.linkrank.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000

SALT_COLUMN = "piece"


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is considered hot and is salted."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


@dataclass(frozen=True)
class HotKeys:
    """The keys of a table that have too many rows for one task, and their salt bucket counts.

    A key with n rows is split into sqrt(n) salt buckets, which balances bucket size against
    replication on the other side of a join. Without hot keys, no salting is added to the plan.
    All hot keys are salted, however many there are; their bucket counts (``piece_counts``) are
    broadcast if ``are_few`` is true.
    """

    piece_counts: DataFrame | None = None
    key_types: tuple[DataType, ...] = ()
    are_few: bool = True

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], threshold: int | None = None
    ) -> HotKeys:
        """Find the keys with more than ``threshold`` rows, defaulting to the session's setting.

        Only key hashes and partial counts are shuffled.
        """
        threshold = (
            get_hot_key_threshold(df.sparkSession) if threshold is None else threshold
        )
        return cls.cut(
            df, keys, f"IF(count(*) > {threshold}, int(sqrt(count(*))) + 1, 1)"
        )

    @classmethod
    def cut(cls, df: DataFrame, keys: Sequence[str], bucket_count_sql: str) -> HotKeys:
        """Compute each key's salt bucket count with the SQL aggregate ``bucket_count_sql``."""
        bucket_counts = (
            df.groupBy(xxhash64(*keys).alias("_key_hash"))
            .agg(expr(f"{bucket_count_sql} AS _pieces"))
            .filter("_pieces > 1")
        )
        bucket_counts, metrics = materialize_with_metrics(
            bucket_counts, keys="count(*)"
        )
        if not metrics["keys"]:
            return cls()
        can_broadcast = fits_broadcast(df.sparkSession, metrics["keys"])
        key_types = tuple(df.schema[key].dataType for key in keys)
        return cls(
            broadcast_once(bucket_counts) if can_broadcast else bucket_counts,
            key_types,
            can_broadcast,
        )

    def __bool__(self) -> bool:
        return self.piece_counts is not None

    @property
    def columns(self) -> list[str]:
        """The salt columns added by `split` and `replicate`; include them in group or join keys."""
        return [SALT_COLUMN] if self else []

    def split(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Assign each row of a hot key to a salt bucket. Identical rows get the same salt."""
        if not self:
            return df
        salt = pmod(F.hash(*df.columns), expr("coalesce(_pieces, 1)"))
        hashed = self._with_key_hash(df, keys)
        if self.are_few:
            with_bucket_counts = hashed.join(self.piece_counts, "_key_hash", "left")
        else:
            with_bucket_counts = salted_join(
                hashed, self.piece_counts, "_key_hash", struct("*"), "left"
            )
        return with_bucket_counts.select(*df.columns, salt.alias(SALT_COLUMN))

    def replicate(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replicate each row of a hot key to all of that key's salt buckets."""
        if not self:
            return df
        salts = expr(f"explode(sequence(0, coalesce(_pieces, 1) - 1)) AS {SALT_COLUMN}")
        with_bucket_counts = self._with_key_hash(df, keys).join(
            self.piece_counts, "_key_hash", "left"
        )
        return with_bucket_counts.select(*df.columns, salts)

    def only_hot(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Filter ``df``, which should have at most one row per salt bucket, to the hot keys."""
        if not self:
            return df.filter("false")
        hot_rows = self._with_key_hash(df, keys).join(
            self.piece_counts, "_key_hash", "left_semi"
        )
        return hot_rows.drop("_key_hash")

    def gather(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition by ``keys`` so that nested aggregations share one shuffle.

        With hot keys, ``df`` is returned unchanged and relies on map-side partial aggregation.
        """
        return df if self else df.repartition(*keys)

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join ``df``, skewed on these hot keys, with ``lookup_df``, which has few rows per key."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"a {how} join would repeat the unmatched lookup rows of hot keys"
            )
        salted = self.split(df, keys)
        replicated_lookup = self.replicate(lookup_df, keys)
        return salted.join(replicated_lookup, [*keys, *self.columns], how).drop(
            SALT_COLUMN
        )

    def _with_key_hash(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        # The hash depends on the data type, so cast the keys to match on both sides of a join.
        cast_keys = [
            col(key).try_cast(dtype)
            for key, dtype in zip(keys, self.key_types, strict=True)
        ]
        return df.withColumn("_key_hash", xxhash64(*cast_keys))


def fits_broadcast(spark: SparkSession, row_count: int | None) -> bool:
    """Return whether an all-numeric table's row count is known and within the broadcast limit."""
    limit = int(spark.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)))
    return row_count is not None and row_count <= limit


def broadcast_once(df: DataFrame) -> DataFrame:
    """Collect a table that `fits_broadcast`, so that all joins in a job reuse one broadcast."""
    return broadcast(df.sparkSession.createDataFrame(df.toArrow()))


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    lookup_rows: int | None = None,
) -> DataFrame:
    """Join ``df`` with ``lookup_df``, detecting and salting hot keys. ``df`` is scanned twice.

    If ``lookup_df`` is all-numeric, ``lookup_rows`` may give a measured upper bound on its row
    count; if that is within the broadcast limit, a broadcast join is used instead.
    """
    if fits_broadcast(df.sparkSession, lookup_rows):
        return df.join(broadcast(lookup_df), list(keys), how)
    return HotKeys.find(df, keys).join(df, lookup_df, keys, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` with ``lookup_df``, which has few rows per key, without detecting hot keys.

    Every key is salted across all partitions by hashing ``salt_by``, and a lookup row is replicated
    only to the salts that occur for its key. Nothing is broadcast; ``df`` is scanned twice.
    """
    # With only one salt per partition, hashing would give some partitions several and others none.
    salt = pmod(xxhash64(salt_by), lit(4 * shuffle_partitions(df.sparkSession)))
    salted = df.withColumn("_salt", salt)
    replicated_lookup = salted.select(key, "_salt").distinct().join(lookup_df, key)
    return salted.join(replicated_lookup, [key, "_salt"], how).drop("_salt")
