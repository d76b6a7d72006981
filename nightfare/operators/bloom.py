"""A Bloom filter (Bloom, 1970) over ids, built and probed with Spark's built-in functions.

Spark injects runtime Bloom filters into some joins, but only where its size estimates allow, and
with one size for the whole session. This one is sized from a key count and applies to any source.
All bits of a key are in the same word, so a probe is a single lookup in generated code.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightfare.functions.columns import aliased_exprs
from nightfare.session import materialize

# These settings give a false positive rate of about 0.5%.
_BITS_PER_KEY = 16
_NUM_HASHES = 5
# Words are aggregated page by page. The filter is capped at 32 MB, enough for 16 million keys.
_WORDS_PER_PAGE = 4096
_MAX_PAGES = 1024


class BloomFilter:
    """A Bloom filter over the rows of ``keys_df``, sized for at most ``count`` keys.

    Key columns must be integers. There are no false negatives; exceeding the filter's maximum
    capacity only increases the false positive rate.
    """

    def __init__(self, keys_df: DataFrame, count: int) -> None:
        page_count = min(
            math.ceil((count + 1) * _BITS_PER_KEY / 64 / _WORDS_PER_PAGE), _MAX_PAGES
        )
        key_hash = f"xxhash64({', '.join(f'bigint({key})' for key in keys_df.columns)})"

        def hash_to_index(shift: int, modulus: int) -> str:
            return f"int(pmod(shiftright({key_hash}, {shift}), {modulus}))"

        bit_masks = (
            f"shiftleft(1L, {hash_to_index(6 * n, 64)})" for n in range(_NUM_HASHES)
        )
        self._place = (
            hash_to_index(44, page_count),
            hash_to_index(32, _WORDS_PER_PAGE),
            " | ".join(bit_masks),
        )
        zero_words_df = keys_df.sparkSession.range(
            page_count * _WORDS_PER_PAGE
        ).selectExpr(
            f"id DIV {_WORDS_PER_PAGE} AS page",
            f"id % {_WORDS_PER_PAGE} AS word",
            "0L AS bits",
        )
        self._pages = materialize(
            zero_words_df.union(keys_df.selectExpr(*self._place))
            .groupBy("page", "word")
            .agg(*aliased_exprs(bits="bit_or(bits)"))
            .groupBy("page")
            .agg(
                *aliased_exprs(
                    words="sort_array(collect_list(struct(word, bits))).bits"
                )
            )
            .agg(
                *aliased_exprs(
                    pages="sort_array(collect_list(struct(page, words))).words"
                )
            )
        )

    def might_contain(self) -> Column:
        """Return a predicate that is false only if the row's key is definitely not in the filter.

        The probed DataFrame must use the same key column names as ``keys_df``.
        """
        page, word, bit_mask = map(F.expr, self._place)
        return F.bitwise_not(self._pages.scalar()[page][word]).bitwiseAND(bit_mask) == 0
