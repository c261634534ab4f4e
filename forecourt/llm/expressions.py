"""Shared column expressions for text and arrays. All of them run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"

_SCAN_BLOCK_SIZE = 512


def words(text: Column) -> Column:
    """Split `text` into words on ASCII whitespace. Null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"{NOT_SPACE}+"), 0)


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def first_words(text: Column, count: Column) -> Column:
    """Truncate `text` after `count` words, preserving the original whitespace."""
    return F.regexp_substr(
        text, F.format_string(f"^(?:{SPACE}*+{NOT_SPACE}++){{%d}}+", count)
    )


def hash_uniform(*columns: Column) -> Column:
    """Hash `columns` to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 12) / float(1 << 52)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inlined in a lambda, it would be re-evaluated per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the cumulative sum or maximum of an array of non-negative integers, depending on `combine`.

    Appending to an array copies it, so long arrays are scanned in blocks to avoid quadratic work.
    """

    def scan(items: Column, initial: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial),
            lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
        )

    def split_into_blocks(items: Column) -> Column:
        block_starts = F.sequence(F.lit(1), F.size(items) + 1, F.lit(_SCAN_BLOCK_SIZE))
        return F.transform(
            block_starts, lambda start: F.slice(items, start, _SCAN_BLOCK_SIZE)
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), combine)
        )
        return let(
            scan(totals, F.lit(0)),
            lambda offsets: F.transform(
                blocks,
                lambda block, i: F.slice(scan(block, offsets[i]), 2, _SCAN_BLOCK_SIZE),
            ),
        )

    return F.flatten(let(let(values, split_into_blocks), scan_blocks))
