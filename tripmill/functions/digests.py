"""Hash digests for comparing rows without shuffling their full contents."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmill.schema import LONG, build_schema

DIGEST_SCHEMA = build_schema(high=LONG, low=LONG)


def row_digest(columns: Sequence[str]) -> Column:
    """Return a 128-bit hash of ``columns``, where null = null, NaN = NaN and 0.0 = -0.0."""
    # Spark's hash skips nulls, so include null flags to encode their positions.
    null_flags = [F.isnull(name) for name in columns]
    hashes = (
        F.xxhash64(F.lit(field), *columns, *null_flags).alias(field)
        for field in DIGEST_SCHEMA.names
    )
    return F.struct(*hashes).alias("digest")
