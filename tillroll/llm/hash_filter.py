"""A Bloom filter that lets tasks discard non-matching hashes before an exact join."""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, expr

_MIN_WORDS, _MAX_WORDS = 2**12, 2**24
# A hash's low bits select a 64-bit word, and the six bits at each shift select a bit in that word.
_SHIFTS = (58, 52, 46, 40, 34)


def broadcast_bloom_filter(hashes: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter over a single column of longs, scanning it twice.

    The filter allocates one word per hash, up to 128 MB, for a false positive rate of about 1 in
    10,000. The rate rises to 1 in 100 at 10^8 hashes; beyond that, the join just does more work.
    """
    num_words = min(max(1 << hashes.count().bit_length(), _MIN_WORDS), _MAX_WORDS)
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in _SHIFTS
    )
    nonzero_words = (
        hashes.toDF("hash")
        .groupBy(col("hash").bitwiseAND(num_words - 1).cast("int").alias("word"))
        .agg(bit_or(expr(mask)).alias("bits"))
        .toArrow()
    )
    words = np.zeros(num_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(words.view(np.uint64))


def probe_bloom_filter(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return indices of the unsigned hashes that may be in the filter, with no false negatives."""
    blocks = words.take(hashes.view(np.int64) & (len(words) - 1))
    indices = np.flatnonzero((blocks >> (hashes >> _SHIFTS[0]) & 1).astype(bool))
    for shift in _SHIFTS[1:]:
        indices = indices[
            (blocks[indices] >> (hashes[indices] >> shift & 63) & 1).astype(bool)
        ]
    return indices
