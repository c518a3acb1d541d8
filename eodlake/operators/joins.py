"""Joins against key lists whose size is checked before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest key list joined by broadcast; longer lists take the salted join.
MAX_BROADCAST_KEYS = 1_000_000
SALT_BUCKETS = 64


def join_key_list(
    df: DataFrame,
    keys: DataFrame,
    on: list[str],
    how: str,
    salt_by: str = "date",
    max_broadcast: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Semi or anti join of ``df`` with the distinct ``on`` values of ``keys``.

    ``keys`` should be a stored table, so counting it is cheap.  Up to
    ``max_broadcast`` keys the list is broadcast and the big side is never
    shuffled.  Beyond that both sides shuffle on the keys plus a salt: the big
    side is salted by ``salt_by`` (a column not in the keys) and the list is
    repeated once per salt, so one key holding many rows is spread over
    ``SALT_BUCKETS`` tasks.  If ``salt_by`` is itself a key, the keys already
    spread the rows and no salt is added.
    """
    k = keys.select(*on).dropna().distinct()
    if k.count() <= max_broadcast:
        return df.join(F.broadcast(k), on, how)
    if salt_by in on:
        return df.join(k, on, how)
    salt = F.pmod(F.hash(salt_by), F.lit(SALT_BUCKETS))
    salted = k.select(*on, F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1))).alias("_salt"))
    return df.withColumn("_salt", salt).join(salted, on + ["_salt"], how).drop("_salt")
