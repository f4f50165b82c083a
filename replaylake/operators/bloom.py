"""A distributed Bloom filter, stored as a DataFrame so it can scale beyond a single machine."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from replaylake.functions.sql import aliased_columns
from replaylake.operators.joins import broadcast_if_small

# Each block is a 40-byte row, giving 2 bytes per key and a false positive rate of about 0.4%.
WORDS_PER_BLOCK = 4
KEYS_PER_BLOCK = 20


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter: a key hashes to one row of ``blocks`` and sets two bits per word."""

    blocks: DataFrame
    n_blocks: int
    key: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, key_cols: Sequence[str]) -> "BloomFilter":
        """Build a filter on the non-null ``key_cols`` of ``df``, sized for their cardinality."""
        n_keys = df.selectExpr(f"approx_count_distinct({_hash(key_cols, 0)})").first()[
            0
        ]
        n_blocks = max(math.ceil(n_keys / KEYS_PER_BLOCK), 1)
        word_aggs = {
            f"word_{word_idx}": f"bit_or({_mask(word_idx)})"
            for word_idx in range(WORDS_PER_BLOCK)
        }
        blocks = (
            _with_block_and_bits(df, key_cols, n_blocks)
            .groupBy("_block")
            .agg(*aliased_columns(**word_aggs))
        )
        return cls(broadcast_if_small(blocks), n_blocks, key_cols)

    def screen(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the flag ``output_col``, true for every inserted key and for rare false positives."""
        all_bits_set = " AND ".join(
            f"(~word_{word_idx} & {_mask(word_idx)}) = 0"
            for word_idx in range(WORDS_PER_BLOCK)
        )
        joined = _with_block_and_bits(df, self.key, self.n_blocks).join(
            self.blocks, "_block", "left"
        )
        return joined.selectExpr(
            *df.columns, f"coalesce({all_bits_set}, false) AS {output_col}"
        )


def _hash(key_cols: Sequence[str], seed: int) -> str:
    return f"xxhash64({seed}, {', '.join(key_cols)})"


def _with_block_and_bits(
    df: DataFrame, key_cols: Sequence[str], n_blocks: int
) -> DataFrame:
    block_expr = f"pmod({_hash(key_cols, 0)}, {n_blocks}L)"
    return df.selectExpr(
        "*", f"{block_expr} AS _block", f"{_hash(key_cols, 1)} AS _bits"
    )


def _mask(word_idx: int) -> str:
    bits = (
        f"shiftleft(1L, int(shiftright(_bits, {12 * word_idx + shift}) & 63))"
        for shift in (0, 6)
    )
    return f"({' | '.join(bits)})"
