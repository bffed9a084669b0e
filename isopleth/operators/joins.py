"""Broadcast and salted joins for data skewed by station or another join key.

Adaptive query execution splits a skewed partition only if it is large in bytes and the next operator does not depend
on the partitioning. That covers a final lookup, but not small rows that are expensive to process, such as requests
for years of daily data, or joins followed by a window or aggregation by station.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isopleth.functions.columns import map_lookup

ROWS_PER_SALT = 20_000
# Only the most frequent keys are salted. Any other key holds less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 256
MAX_SALTS = 8192
# With a few fixed-width columns per station, a broadcast of this size is tens of megabytes.
MAX_BROADCAST_STATIONS = 1_000_000
MAX_BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class HotKeys:
    """Join keys with too many rows for one task, and the number of salt buckets for each."""

    n_salts: Mapping[int | str, int]
    row_id: str
    key: str

    @classmethod
    def among(cls, rows: DataFrame, row_id: str, key: str = "station_id") -> "HotKeys":
        """Detect hot keys. ``row_id`` names an identifier column, hashed so salts are deterministic across retries."""
        key_counts = (
            rows.dropna(subset=key)
            .groupBy(key)
            .count()
            .where(F.col("count") > ROWS_PER_SALT)
        )
        top_keys = key_counts.orderBy(F.desc("count")).take(MAX_HOT_KEYS)
        return cls(
            {
                value: min(math.ceil(count / ROWS_PER_SALT), MAX_SALTS)
                for value, count in top_keys
            },
            row_id,
            key,
        )

    def join(
        self,
        rows: DataFrame,
        lookup_df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Run a salted inner or left join, replicating ``lookup_df`` per salt. ``keys`` must include ``self.key``."""
        if not self.n_salts:
            return rows.join(lookup_df, list(keys), how)
        n_salts = F.coalesce(map_lookup(self.key, self.n_salts), F.lit(1))
        salted_df = rows.withColumn("_salt", F.pmod(F.hash(self.row_id), n_salts))
        replicated_df = lookup_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def join_to_stations(
    observations: DataFrame, stations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join observations to a narrow stored table with one row per station, broadcasting it if it is small enough."""
    if stations.count() <= MAX_BROADCAST_STATIONS:
        return observations.join(F.broadcast(stations), "station_id", how)
    return HotKeys.among(observations, "row_id").join(
        observations, stations, ["station_id"], how
    )


def join_on_skewed_key(
    days: DataFrame, lookup_df: DataFrame, key: str, how: str
) -> DataFrame:
    """Join days to a stored lookup table with one row per string ``key``. A few keys usually cover most days."""
    estimated_bytes = (
        lookup_df.agg(
            F.sum(F.octet_length(F.struct("*").cast("string")) + _ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )
    if estimated_bytes <= MAX_BROADCAST_BYTES:
        return days.join(F.broadcast(lookup_df), key, how)
    return HotKeys.among(days, "station_id", key).join(days, lookup_df, [key], how)
