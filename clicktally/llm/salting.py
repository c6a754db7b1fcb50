"""Salted joins for skewed keys.

Each row gets one of 64 salts, and the join is on key and salt. The other side is replicated only for the salts that
occur for its key, which are aggregated into a 64-bit mask, so low-frequency keys avoid the full fan-out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUM_SALTS = 64


def salt(*cols: Column | str) -> Column:
    """Build the ``salt`` column by hashing ``cols``, which should vary within a hot key."""
    return F.pmod(F.xxhash64(*cols), F.lit(_NUM_SALTS)).cast("int").alias("salt")


def collect_salts() -> Column:
    """Aggregate a group's ``salt`` values into the ``salts`` bitmask."""
    return F.bit_or(F.expr("shiftleft(1L, salt)")).alias("salts")


def explode_salts(groups: DataFrame) -> DataFrame:
    """Replicate each row once for every ``salt`` set in its ``salts`` bitmask."""
    used_salts = F.filter(
        F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)),
        lambda value: F.getbit("salts", value) == 1,
    )
    return groups.withColumn("salt", F.explode(used_salts)).drop("salts")


def salted_join(salted_df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner join ``salted_df`` with ``lookup_df``. ``salted_df`` needs a ``salt`` column and is read twice."""
    salts_by_key = salted_df.groupBy(key).agg(collect_salts())
    return salted_df.join(
        explode_salts(lookup_df.join(salts_by_key, key)), [key, "salt"]
    )
