"""Skew-aware joins for data in which one key holds a large share of the rows.

Spark only splits a hot key automatically if the join's partitioning is not reused downstream. Use
these joins when it is reused, or when the rows are too wide to shuffle.
"""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from jobsieve.sources.scratch import materialize

# A key is hot if it holds more than 1 / MAX_HOT_KEYS of the rows, which bounds the hot key count.
MAX_HOT_KEYS = 10_000

# Lookup rows for hot keys are broadcast up to this size. Above it, the join is salted.
MAX_HOT_BYTES = 32 << 20

# A tiled many-to-many join never splits a key with at most this many rows on each side.
TILE_SIDE = 256

# Tiles are enlarged until the output pairs would fill about this many per shuffle partition.
TILES_PER_PARTITION = 8

# A tiled join uses extra partitions if each task would otherwise sort more rows than this.
ROWS_PER_TASK = 2_000_000

# Maximum rows (two longs each) in a Bloom filter, regardless of the number of keys.
SIEVE_WORDS = 1 << 21

_BYTES_PER_VALUE = 8


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the uncompressed table is within the session's broadcast threshold."""
    setting = table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    limit_bytes = int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
    return limit_bytes >= 0 and _size_in_bytes(table) <= limit_bytes


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Broadcast the table if it fits. Larger tables are shuffled, so the key must not be skewed."""
    return F.broadcast(table) if fits_broadcast(table) else table


def build_bloom_filter(keys: DataFrame) -> DataFrame:
    """Build a Bloom filter as a DataFrame. Each key sets three `_bits` in one `_word`."""
    word, mask = _bloom_word_and_mask(keys.columns)
    return keys.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))


def apply_bloom_filter(
    rows: DataFrame, bloom_filter: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Keep rows whose key may be in the Bloom filter, without a shuffle. Supports streaming input.

    Key column types must match those used to build the filter. With 30 million keys, the false
    positive rate is one in seven.
    """
    word, mask = _bloom_word_and_mask(on)
    might_contain = (word == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) == mask)
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `rows` to materialized `keys` on all of its columns, using null-safe equality."""
    return _skew_aware_join(rows, keys, keys.columns, "left_semi")


def lookup_join(rows: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join to a materialized lookup table with one row per key, using null-safe equality.

    A table within the broadcast threshold is broadcast. For a larger table, only its hot key
    entries are broadcast, so rows with hot keys avoid the shuffle and the rest are shuffled.
    """
    return _skew_aware_join(rows, table, on, "left")


def tiled_join(
    left: DataFrame, right: DataFrame, on: str, left_id: str, right_id: str
) -> DataFrame:
    """Inner join on a many-to-many key that may be skewed on both sides.

    On each side, the rows of a large key are hashed into blocks by id, and each left/right block
    pair (a tile) becomes its own join key. This spreads a key's pairs across tasks and loses none.
    Each row is replicated once per block on the other side, so the block size scales with the
    square root of the total pair count. For a fixed number of shuffle partitions, shuffle volume
    then grows at most linearly with the input.
    """
    join_keys = left.select(on, F.lit(True).alias("is_left")).union(
        right.select(on, F.lit(False))
    )
    counts = join_keys.groupBy(on).agg(
        F.count_if("is_left").alias("_lefts"),
        F.count_if(~F.col("is_left")).alias("_rights"),
    )
    n_left = F.col("_lefts")
    n_right = F.col("_rights")
    totals = Observation()
    sums = F.sum(n_left + n_right).alias("rows"), F.sum(
        n_left.cast("double") * n_right
    ).alias("pairs")
    counts = materialize(
        counts.observe(totals, *sums).filter(F.greatest(n_left, n_right) > TILE_SIDE)
    )
    n_rows, n_pairs = (totals.get.get(name) or 0 for name in ("rows", "pairs"))

    n_partitions = shuffle_partitions(left)
    block_size = max(
        TILE_SIDE, math.sqrt(n_pairs / (n_partitions * TILES_PER_PARTITION))
    )
    block_counts = counts.filter(F.greatest(n_left, n_right) > block_size).withColumns(
        {"_lefts": F.ceil(n_left / block_size), "_rights": F.ceil(n_right / block_size)}
    )

    def assign_tiles(
        rows: DataFrame, id_col: str, own_col: str, other_col: str
    ) -> DataFrame:
        joined = (
            lookup_join(rows, block_counts, [on])
            .fillna(1, [own_col, other_col])
            .filter(F.col(other_col) > 0)
        )
        other_blocks = F.explode(F.sequence(F.lit(0), F.col(other_col) - 1))
        return joined.withColumn(
            own_col, F.pmod(F.xxhash64(id_col), own_col)
        ).withColumn(other_col, other_blocks)

    join_cols = [on]
    if not block_counts.isEmpty():
        left = assign_tiles(left, left_id, "_lefts", "_rights")
        right = assign_tiles(right, right_id, "_rights", "_lefts")
        join_cols += ["_lefts", "_rights"]
    # Set the partition count explicitly: Spark sizes tasks by input, which understates the work.
    repartitioned = left.repartition(
        max(n_partitions, math.ceil(n_rows / ROWS_PER_TASK)), *join_cols
    )
    return repartitioned.join(right.hint("merge"), join_cols).drop(*join_cols[1:])


def shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _skew_aware_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    if fits_broadcast(table):
        return _null_safe_join(rows, F.broadcast(table), on, how)
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(rows.schema[name].dataType) for name in on)
    )
    hot_hashes = F.broadcast(_find_hot_key_hashes(rows, key_hash))
    if hot_hashes.isEmpty():
        return _null_safe_join(rows, table.hint("merge"), on, how)

    is_hot = key_hash == F.col("_hash")
    hot_rows = rows.join(hot_hashes, is_hot, "left_semi")
    hot_lookup = materialize(
        table.join(hot_hashes, is_hot, "left_semi").dropDuplicates(list(on))
    )
    if _size_in_bytes(hot_lookup) <= MAX_HOT_BYTES:
        hot_joined = _null_safe_join(hot_rows, F.broadcast(hot_lookup), on, how)
    else:
        n_salts = shuffle_partitions(rows)
        salted = hot_rows.withColumn("_salt", F.spark_partition_id() % n_salts)
        salted_lookup = _null_safe_join(
            salted.select(*on, "_salt").distinct(),
            hot_lookup.hint("merge"),
            on,
            "inner",
        )
        hot_joined = _null_safe_join(
            salted, materialize(salted_lookup).hint("merge"), [*on, "_salt"], how
        ).drop("_salt")
    cold_joined = _null_safe_join(
        rows.join(hot_hashes, is_hot, "left_anti"), table.hint("merge"), on, how
    )
    return hot_joined.unionByName(cold_joined)


def _find_hot_key_hashes(rows: DataFrame, key_hash: Column) -> DataFrame:
    counts = rows.groupBy(key_hash.alias("_hash")).agg(F.count("*").alias("_rows"))
    total = counts.agg(F.sum("_rows")).scalar()
    return materialize(
        counts.filter(F.col("_rows") > total / MAX_HOT_KEYS).select("_hash")
    )


def _size_in_bytes(table: DataFrame) -> int:
    row_bytes = F.lit(_BYTES_PER_VALUE * (len(table.columns) + 1)).cast("long")
    for field in table.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += F.zeroifnull(F.octet_length(field.name))
        elif not isinstance(field.dataType, AtomicType):
            row_bytes += F.zeroifnull(F.octet_length(F.to_json(field.name)))
    return table.agg(F.sum(row_bytes)).first()[0] or 0


def _bloom_word_and_mask(key: Sequence[str]) -> tuple[Column, Column]:
    hash_sql = f"xxhash64({', '.join(f'`{name}`' for name in key)})"
    bits = (
        f"shiftleft(1L, int(shiftright({hash_sql}, {offset}) & 63))"
        for offset in (40, 46, 52)
    )
    return F.pmod(F.expr(hash_sql), SIEVE_WORDS), F.expr(" | ".join(bits))


def _null_safe_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    aliases = {name: f"_key_{name}" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
