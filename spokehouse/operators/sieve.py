"""A Bloom filter for pre-filtering rows against a set of keys, without shuffling either side.

The filter is itself a DataFrame of 64-bit words, so it is built and probed entirely with DataFrame expressions.

See Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters" (2007).
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.lookup import lookup

# Four keys per word give a false positive rate of about 1 in 200.
KEYS_PER_WORD = 4
BITS_PER_KEY = 4

# Maximum number of rows to broadcast. An overfull filter has more false positives, but never false negatives.
MAX_WORDS = 2**21


class BloomFilter:
    """A Bloom filter on the column `key`. The input is read more than once, so it should be materialized."""

    def __init__(self, df: DataFrame, key: str, max_words: int = MAX_WORDS):
        self._keys, self._key = df.select(key), key
        self._n_words = min(df.count() // KEYS_PER_WORD + 1, max_words)
        word_index, mask = self._place(F.xxhash64(key))
        self._words = df.groupBy(word_index).agg(F.bit_or(mask))

    def split(
        self, df: DataFrame, *keys: Column, nulls_pass: bool = False
    ) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches. Rows with equal keys land on the same side.

        If given, `keys` are probed instead of the filter's key column, and a row passes if any of them may match.
        """
        probed, may_match = df, F.lit(False)
        for i, key in enumerate(keys or [F.col(self._key)]):
            hash_col, index_col, bits_col = (
                f"_{name}{i}" for name in ("hash", "word", "bits")
            )
            word_index, mask = self._place(F.col(hash_col))
            words = F.broadcast(self._words.toDF(index_col, bits_col))
            probed = probed.withColumn(hash_col, F.xxhash64(key)).join(
                words, word_index == F.col(index_col), "left"
            )
            # Use the mask only once: a filter inlines every reference, and the JVM does not compile oversized methods.
            missing_bits = mask.bitwiseAND(F.bitwise_not(bits_col))
            may_match |= F.when(F.isnull(key), nulls_pass).otherwise(
                missing_bits.eqNullSafe(0)
            )
        return probed.filter(may_match).select(df.columns), probed.filter(
            ~may_match
        ).select(df.columns)

    def matches(self, df: DataFrame) -> DataFrame:
        """Return the rows with an exact key match. Only rows that pass the filter reach the semi join."""
        return lookup(self.split(df)[0], self._keys.distinct(), self._key, "left_semi")

    def _place(self, key_hash: Column) -> tuple[Column, Column]:
        """Return the word index for a hash and its bit mask within that word."""
        word_index = F.pmod(
            F.shiftright(key_hash, 6 * BITS_PER_KEY), F.lit(self._n_words)
        )
        return word_index, reduce(
            Column.bitwiseOR,
            (_bit_mask(F.shiftright(key_hash, 6 * i)) for i in range(BITS_PER_KEY)),
        )


def _bit_mask(value: Column) -> Column:
    """Return a 64-bit word with one bit set, at the position given by the lowest six bits of `value`."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), value.bitwiseAND(63).cast("int")
    )
