"""Pseudonymise account names with HMAC tokens."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, sha2, unhex, when

from fraudlens.sources.workspace import create_literal_df

ACCOUNT_COLUMNS = ("nameorig", "namedest")
# The block size of SHA-256, and the inner and outer pads of HMAC (RFC 2104).
_BLOCK_BYTES = 64
_PADS = (0x36, 0x5C)


def with_account_tokens(
    df: DataFrame, key: bytes, columns: Sequence[str] = ACCOUNT_COLUMNS
) -> DataFrame:
    """Replace each non-null account name with its hex HMAC-SHA-256, prefixed with M for merchants and C otherwise.

    The key is passed to tasks as data rather than as a literal, so it never appears in query plans or event logs.
    """
    if not key:
        raise ValueError("the key must not be empty")
    key_block = (
        hashlib.sha256(key).digest() if len(key) > _BLOCK_BYTES else key
    ).ljust(_BLOCK_BYTES, b"\0")
    inner_key, outer_key = (
        create_literal_df(
            df.sparkSession,
            [{"pad": bytes(byte ^ pad for byte in key_block)}],
            "pad binary",
        ).scalar()
        for pad in _PADS
    )

    def tokenise(name: Column) -> Column:
        digest = sha2(
            concat(outer_key, unhex(sha2(concat(inner_key, name.cast("binary")), 256))),
            256,
        )
        return concat(when(name.startswith("M"), "M").otherwise("C"), digest)

    return df.withColumns({column: tokenise(col(column)) for column in columns})
