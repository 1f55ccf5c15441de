"""Row hashes for comparing and sampling rows without shuffling all their columns.

Hash every column a projection reads, including pass-through columns, so that Spark's codegen emits the hashing as a
separate method. When inlined into the scan loop, it takes far longer to JIT-compile, and tasks run slowly until then.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, struct

from tallyframe.functions.columns import quoted


def row_hash(columns: Sequence[str], seed: int) -> Column:
    """Compute a 64-bit hash of the given columns.

    ``xxhash64`` skips nulls, so each value is followed by a null flag to keep (1, null) and (null, 1) from colliding.
    """
    hash_args = [
        str(seed),
        *(f"{quoted(name)}, isnull({quoted(name)})" for name in columns),
    ]
    return expr(f"xxhash64({', '.join(hash_args)})")


def row_fingerprint(columns: Sequence[str]) -> Column:
    """Compute a 128-bit fingerprint of the given columns for equality comparisons.

    The probability of any collision among 10^12 distinct rows is about 10^-15.
    """
    return struct(
        row_hash(columns, seed=-1).alias("first"),
        row_hash(columns, seed=-2).alias("second"),
    )


def uniform(columns: Sequence[str], seed: int) -> Column:
    """Return a pseudo-random number in [0, 1] per row, determined only by the seed and the given columns."""
    return row_hash(columns, seed) / 2.0**64 + 0.5
