"""Keyed hashing and keyring helpers, expressed with Spark's built-in functions.

HMAC-SHA256 is two nested SHA-256 calls over the key padded to the 64-byte block and XOR-ed with the
inner and outer pads.  The pads are derived once per key on the (small) keyring table and then joined
to the messages, so secrets never appear as literals in query plans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 64
IPAD = 0x36
OPAD = 0x5C


def xor_pad(secret: Column, pad: int) -> Column:
    """``secret`` (at most 64 bytes) zero-padded to the block and XOR-ed byte-wise with ``pad``."""
    hexed = F.rpad(F.hex(secret), BLOCK * 2, "0")
    parts = F.transform(
        F.sequence(F.lit(1), F.lit(BLOCK * 2 - 1), F.lit(2)),
        lambda pos: F.lpad(
            F.hex(F.conv(F.substr(hexed, pos, F.lit(2)), 16, 10).cast("int").bitwiseXOR(F.lit(pad))),
            2,
            "0",
        ),
    )
    return F.unhex(F.array_join(parts, ""))


def hmac_sha256(ipad_key: Column, opad_key: Column, message: Column) -> Column:
    """Binary HMAC-SHA256 of ``message`` (binary) given the pre-computed padded keys."""
    inner = F.unhex(F.sha2(F.concat(ipad_key, message), 256))
    return F.unhex(F.sha2(F.concat(opad_key, inner), 256))


def b64(col: Column) -> Column:
    """Standard padded base64 without line breaks."""
    return F.regexp_replace(F.base64(col), "[\\r\\n]", "")


def keyring_pads(keyring: DataFrame, purpose: str | None = None) -> DataFrame:
    """Keyring rows with ``ipad_key`` and ``opad_key`` columns (secrets over 64 bytes are hashed first)."""
    kr = keyring if purpose is None else keyring.filter(F.col("purpose") == purpose)
    secret = F.when(F.octet_length("secret") > BLOCK, F.unhex(F.sha2("secret", 256))).otherwise(F.col("secret"))
    return kr.select(
        "key_id", "purpose", "algorithm", "valid_from", "retired_at",
        xor_pad(secret, IPAD).alias("ipad_key"), xor_pad(secret, OPAD).alias("opad_key"),
        F.col("secret"),
    )
