"""Shared column expressions for text, URLs and arrays."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def text_digest(text: Column | str) -> Column:
    """Return a 128-bit digest to shuffle in place of the text. Null is treated as empty."""
    return F.unhex(F.md5(null_to_empty(text)))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column | str) -> Column:
    """Extract the lowercased host from the first ``://`` to ``/``, ``?`` or ``#``, else empty."""
    return ascii_lower(F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``. Empty if there is no host."""
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda uses it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prevent_inlining(**columns: Column) -> Column:
    """Wrap columns for a ``select`` so Spark cannot inline them into later filters or lambdas."""
    return F.inline(
        F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's prefix scan (e.g. running sum or max) in log(n) passes instead of n."""

    def scan_step(acc: Column, step: Column) -> Column:
        offset = F.pow(2, step).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < offset, x).otherwise(combine(acc[i - offset], x)),
        )

    def scan(array: Column) -> Column:
        last_step = F.floor(F.log2(F.greatest(F.size(array), F.lit(1))))
        return F.aggregate(F.sequence(F.lit(0), last_step), array, scan_step)

    return let(values, scan)


def word_hashes(words: Column | str) -> Column:
    """Return a 64-bit hash of each word."""
    return F.transform(words, lambda word: F.xxhash64(word))


def shingle_hashes(values: Column, width: int) -> Column:
    """Hash each shingle of ``width`` elements, in order. Shorter arrays yield a single shingle."""

    def hash_shingles(array: Column) -> Column:
        def hash_shingle(first: Column, i: Column) -> Column:
            return F.xxhash64(
                first, *(F.get(array, i + offset) for offset in range(1, width))
            )

        first_elements = F.slice(
            array, 1, F.greatest(F.size(array) - (width - 1), F.lit(1))
        )
        return F.transform(first_elements, hash_shingle)

    return let(values, hash_shingles)
