"""Protection jobs: payload encryption, decryption and re-keying, and signing for republication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventledger.operators.gates import sign_messages
from eventledger.operators.protect import decrypt_payloads, encrypt_payloads, rekey_payloads
from eventledger.plans import settings
from eventledger.plans.common import envelopes, table


def payload_encryption(spark: SparkSession, base: str) -> DataFrame:
    """Bodies of sensitive subjects encrypted with the active key; metadata stays clear."""
    df = encrypt_payloads(envelopes(spark, base), table(spark, base, "keyring"), settings.ENCRYPTION_POLICY)
    c = F.col("cipher")
    return df.select(
        "arrival", "encrypted", c["key_id"].alias("key_id"), c["algorithm"].alias("algorithm"), c["nonce"].alias("nonce"),
        c["ciphertext"].alias("ciphertext"), c["tag_length"].alias("tag_length"),
        c["plaintext_sha256"].alias("plaintext_sha256"), c["plaintext_size_bytes"].alias("plaintext_size_bytes"),
    )


def decrypt_table(encrypted: DataFrame, keyring: DataFrame) -> DataFrame:
    """Rows of ``(arrival, cipher)`` decrypted by each row's key id: ``arrival, status, data``."""
    return decrypt_payloads(encrypted, keyring).select("arrival", F.col("decrypt_status").alias("status"), F.col("plaintext").alias("data"))


def rekey_table(encrypted: DataFrame, keyring: DataFrame, new_key_id: str) -> DataFrame:
    """Rows of ``(arrival, cipher)`` re-encrypted under ``new_key_id``."""
    c = F.col("cipher")
    return rekey_payloads(encrypted, keyring, new_key_id).select(
        "arrival", c["key_id"].alias("key_id"), c["nonce"].alias("nonce"), c["ciphertext"].alias("ciphertext"),
        c["plaintext_sha256"].alias("plaintext_sha256"), c["plaintext_size_bytes"].alias("plaintext_size_bytes"),
    )


def message_signing(spark: SparkSession, base: str) -> DataFrame:
    """Signatures that the signature gate accepts, for messages about to be republished."""
    df = sign_messages(envelopes(spark, base), table(spark, base, "keyring"), settings.SIGNING_KEY_ID, settings.SIGNATURE_POLICY)
    return df.select("arrival", F.col("signature_algorithm").alias("algorithm"), F.col("signature_key_id").alias("key_id"), "signature")
