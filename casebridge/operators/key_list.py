"""Filter wide tables by a key list of any size, shuffling keys instead of full rows."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    get,
    isnotnull,
    isnull,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from casebridge.operators.relational import (
    broadcast_if_small,
    fits_broadcast,
    join_lookup,
    prevent_broadcast,
)
from casebridge.workspace import materialize

# Each key sets BITS_PER_KEY bits of one 64-bit word in one block. MAX_BLOCKS caps the filter at 32 MB.
BITS_PER_KEY = 4
WORDS_PER_BLOCK = 64
KEYS_PER_BLOCK = 256
MAX_BLOCKS = 2**16


def _address(key: str, num_blocks: int) -> tuple[Column, Column, Column]:
    """Return a key's Bloom filter block index, word index and bit mask."""
    key_hash = xxhash64(key)

    def hash_slice(position: int, modulus: int) -> Column:
        return pmod(shiftright(key_hash, 6 * position), lit(modulus)).cast("int")

    masks = [
        call_function("shiftleft", lit(1).cast("long"), hash_slice(i, 64))
        for i in range(BITS_PER_KEY)
    ]
    return (
        hash_slice(BITS_PER_KEY + 1, num_blocks),
        hash_slice(BITS_PER_KEY, WORDS_PER_BLOCK),
        reduce(Column.bitwiseOR, masks),
    )


def _build_bloom_filter(keys: DataFrame, num_blocks: int) -> DataFrame:
    """Build a blocked Bloom filter over ``keys``, with one ``_words`` array per ``_block``."""
    empty_filter = keys.sparkSession.range(num_blocks * WORDS_PER_BLOCK).selectExpr(
        f"int(id div {WORDS_PER_BLOCK}) AS _block",
        f"int(id % {WORDS_PER_BLOCK}) AS word",
        "0L AS bits",
    )
    return (
        empty_filter.union(keys.select(*_address(*keys.columns, num_blocks)))
        .repartition("_block")
        .groupBy("_block", "word")
        .agg(bit_or("bits").alias("bits"))
        .groupBy("_block")
        .agg(sort_array(collect_list(struct("word", "bits")))["bits"].alias("_words"))
    )


class KeyList:
    """A materialized column of distinct keys. Null keys never match.

    A small list is broadcast directly. For a large list, a Bloom filter is broadcast instead and a
    key-only join identifies its false positives, so the result is exact either way. Full rows are
    shuffled only if the false positives are themselves too large to broadcast.
    """

    def __init__(self, keys: DataFrame):
        self._keys, self._filter = keys, None
        if not fits_broadcast(keys):
            self._blocks = min(keys.count() // KEYS_PER_BLOCK + 1, MAX_BLOCKS)
            self._filter = broadcast(
                materialize(_build_bloom_filter(keys, self._blocks))
            )

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "KeyList":
        """Build a key list from the distinct values of column ``key`` in ``df``."""
        return cls(materialize(df.select(key).distinct()))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return matched and unmatched rows. The key column must have the list's name and type."""
        [key] = self._keys.columns
        if self._filter is None:
            keys = broadcast(self._keys)
            return join_lookup(df, keys, [key], "left_semi"), join_lookup(
                df, keys, [key], "left_anti"
            )

        block, word, mask = _address(key, self._blocks)
        probed_df = (
            df.join(self._filter, block == col("_block"), "left")
            .withColumn(
                "_passes",
                isnotnull(key) & (get("_words", word).bitwiseAND(mask) == mask),
            )
            .drop(*self._filter.columns)
        )
        candidate_keys = probed_df.filter("_passes").select(key).distinct()
        # Avoid an anti join: Spark would push it below the filter and distinct, shuffling every row's key.
        checked_keys = candidate_keys.join(
            prevent_broadcast(self._keys.withColumn("_is_listed", lit(True))),
            key,
            "left",
        )
        false_positives = broadcast_if_small(
            materialize(checked_keys.filter(isnull("_is_listed")).select(key))
        )
        flagged_df = join_lookup(
            probed_df, false_positives.withColumn("_is_stray", lit(True)), [key]
        )
        is_match = col("_passes") & isnull("_is_stray")
        return tuple(
            flagged_df.filter(predicate).drop("_passes", "_is_stray")
            for predicate in (is_match, ~is_match)
        )

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the list."""
        return self.split(df)[0]
