"""Checksums of payload bytes, by Spark's built-in digest functions, and CRC32 values of bytes that lie apart."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, functions as F
from pyspark.sql.types import LongType

#: Polynomial of CRC32, lowest power first: the highest bit of a value stands for x to the power 0.
CRC32_POLYNOMIAL = 0xEDB88320


def md5_hex(content: Column | str) -> Column:
    """Lower-case hex MD5 of a binary column."""
    return F.md5(F.col(content) if isinstance(content, str) else content)


def checksum_by_name(content: Column, algorithm: Column) -> Column:
    """Digest selected by an algorithm name given per row.

    The name is upper-cased; ``MD5``, ``SHA1``/``SHA-1``, ``SHA-256`` and ``SHA-512`` are known, any other
    name gives null.  The result is lower-case hex.
    """
    name = F.upper(algorithm)
    return (
        F.when(name == "MD5", F.md5(content))
        .when(name.isin("SHA1", "SHA-1"), F.sha1(content))
        .when(name == "SHA-256", F.sha2(content, 256))
        .when(name == "SHA-512", F.sha2(content, 512))
    )


def _times(factor: int, values: np.ndarray) -> np.ndarray:
    """Product of ``factor`` and each value, as polynomials modulo that of CRC32."""
    product = np.zeros_like(values)
    for bit in range(31, -1, -1):
        if factor >> bit & 1:
            product ^= values
        values = (values >> np.uint32(1)) ^ (values & np.uint32(1)) * np.uint32(CRC32_POLYNOMIAL)
    return product


def crc32_shifted(crcs: np.ndarray, following: np.ndarray) -> np.ndarray:
    """What each CRC32 adds to that of a whole in which ``following`` bytes come after its part."""
    crcs, following = crcs.astype(np.uint32), following.copy()
    power = 1 << 23  # x to the power 8: one byte
    while following.any():
        odd = (following & 1).astype(bool)
        crcs[odd] = _times(power, crcs[odd])
        following >>= 1
        power = int(_times(power, np.array([power], np.uint32))[0])
    return crcs


@F.arrow_udf(LongType())
def _shifted(crcs: pa.Array, following: pa.Array) -> pa.Array:
    values = (c.fill_null(0).to_numpy(zero_copy_only=False) for c in (crcs, following))
    return pa.array(crc32_shifted(*values).astype(np.int64))


def crc32_joined(crc: Column, following: Column) -> Column:
    """Aggregate: CRC32 of parts put together, from each part's own and the number of bytes that come after it.

    The parts may lie in any order and on any executor; their bytes are not needed.
    """
    return F.coalesce(F.bit_xor(_shifted(crc.cast("long"), following.cast("long"))), F.lit(0).cast("long"))


# Ship this module's task-side helpers with the functions themselves, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
