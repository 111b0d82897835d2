"""Payload encryption, decryption and re-keying with AES-256-GCM on the JVM.

``aes_encrypt`` draws a fresh random 12-byte nonce per row and returns nonce, ciphertext and 16-byte
tag.  Catalyst treats it as deterministic and may copy the call into several consumers, which would
encrypt a row twice with different nonces; the result is therefore bound once inside a lambda
(``transform(array(x), c -> ...)[0]``) before it is split.  Keys come from the keyring table through a
broadcast join (size-checked) and are dropped right after use, so no secret appears as a plan literal.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventledger.functions.crypto import b64
from eventledger.functions.subjects import subject_matches

ENCRYPTED_SCHEMA = "encrypted-payload"
NONCE_BYTES = 12
TAG_BYTES = 16


@dataclass(frozen=True)
class EncryptionRule:
    pattern: str
    enabled: bool = True
    key_id: str | None = None  # None: the policy's key


@dataclass(frozen=True)
class EncryptionPolicy:
    rules: tuple[EncryptionRule, ...] = ()
    key_id: str | None = None
    encrypt_unmatched: bool = False
    algorithm: str = "aes-256-gcm"


def _bind_encrypt(plain: Column, key: Column) -> Column:
    """``struct<nonce, ciphertext>`` (binary; ciphertext includes the tag) from a single encryption."""
    enc = F.aes_encrypt(plain, key, F.lit("GCM"), F.lit("DEFAULT"))
    return F.get(
        F.transform(
            F.array(enc),
            lambda c: F.struct(
                F.substring(c, 1, NONCE_BYTES).alias("nonce"),
                F.substr(c, F.lit(NONCE_BYTES + 1), F.octet_length(c) - F.lit(NONCE_BYTES)).alias("ciphertext"),
            ),
        ),
        0,
    )


def _keys(keyring: DataFrame, alias: str) -> DataFrame:
    kr = keyring.filter(F.col("purpose") == "encryption").select(
        F.col("key_id").alias(f"{alias}_id"), F.col("algorithm").alias(f"{alias}_alg"), F.col("secret").alias(f"{alias}_secret")
    )
    return kr


def encrypt_payloads(df: DataFrame, keyring: DataFrame, policy: EncryptionPolicy, plaintext: str = "data") -> DataFrame:
    """Adds ``encrypted`` and ``cipher`` (struct of the encrypted-body fields, null when not encrypted).

    The first matching rule decides (a disabled rule exempts); unmatched rows follow
    ``encrypt_unmatched``.
    """
    chosen = None
    for r in policy.rules:
        cond = subject_matches(F.col("subject"), r.pattern)
        kid = F.lit(r.key_id or policy.key_id) if r.enabled else F.lit(None).cast("string")
        chosen = F.when(cond, kid) if chosen is None else chosen.when(cond, kid)
    fallback = F.lit(policy.key_id if policy.encrypt_unmatched else None).cast("string")
    chosen = fallback if chosen is None else chosen.otherwise(fallback)
    keys = _keys(keyring, "_enc")
    df = df.withColumn("_enc_kid", chosen).join(keys, F.col("_enc_kid") == keys["_enc_id"], "left")
    plain = F.coalesce(F.col(plaintext), F.lit(b"").cast("binary"))
    sealed = _bind_encrypt(plain, F.col("_enc_secret"))
    cipher = F.struct(
        F.lit(ENCRYPTED_SCHEMA).alias("schema"),
        F.lit(1).alias("version"),
        F.lit(policy.algorithm).alias("algorithm"),
        F.col("_enc_kid").alias("key_id"),
        b64(F.col("_sealed.nonce")).alias("nonce"),
        F.lit(NONCE_BYTES).alias("nonce_size_bytes"),
        b64(F.col("_sealed.ciphertext")).alias("ciphertext"),
        F.lit("base64").alias("ciphertext_encoding"),
        F.lit(TAG_BYTES).alias("tag_length"),
        F.sha2(plain, 256).alias("plaintext_sha256"),
        F.octet_length(plain).cast("long").alias("plaintext_size_bytes"),
    )
    encrypting = F.col("_enc_kid").isNotNull()
    missing_key = encrypting & F.col("_enc_secret").isNull()
    return (
        df.withColumn("_sealed", F.when(encrypting & ~missing_key, sealed))
        .withColumn("encrypted", encrypting & ~missing_key)
        .withColumn("encryption_reason", F.when(missing_key, F.lit("encryption_key_missing")))
        .withColumn("cipher", F.when(F.col("encrypted"), cipher))
        .drop("_sealed", "_enc_kid", "_enc_id", "_enc_alg", "_enc_secret")
    )


def with_sealed_bodies(df: DataFrame, keyring: DataFrame, policy: EncryptionPolicy) -> DataFrame:
    """Put the encrypted document (canonical JSON, also in ``sealed``) in the place of every covered body.

    ``original_sha256`` keeps the digest of the body as it came.  A covered body whose key is missing is removed, and
    ``encryption_reason`` says so.
    """
    plain = F.coalesce(F.col("data"), F.lit(b"").cast("binary"))
    df = encrypt_payloads(df.withColumn("original_sha256", F.sha2(plain, 256)), keyring, policy)
    fields = sorted(f.split(" ")[0] for f in CIPHER_SCHEMA.split(", "))
    document = F.when(F.col("encrypted"), F.to_json(F.struct(*[F.col(f"cipher.{f}").alias(f) for f in fields])))
    # A generator's output is computed once for each row, so every later column sees the same nonce.
    df = df.select("*", F.inline(F.array(F.struct(document.alias("sealed"))))).drop("cipher")
    body = F.when(F.col("sealed").isNotNull(), F.encode("sealed", "UTF-8")).when(F.col("encryption_reason").isNull(), F.col("data"))
    return df.withColumn("data", body)


CIPHER_SCHEMA = (
    "schema string, version int, algorithm string, key_id string, nonce string, nonce_size_bytes int, "
    "ciphertext string, ciphertext_encoding string, tag_length int, plaintext_sha256 string, plaintext_size_bytes bigint"
)


def decrypt_payloads(df: DataFrame, keyring: DataFrame, cipher: str = "cipher") -> DataFrame:
    """Adds ``decrypt_status`` (``ok``, ``unknown_key``, ``invalid`` or ``failed``) and ``plaintext``.

    The key is picked per row by the cipher's ``key_id``, so one table may span key rotations.  Tag,
    size and SHA-256 of the result are checked; only ``ok`` rows carry plaintext.
    """
    keys = _keys(keyring, "_dec")
    c = F.col(cipher)
    df = df.join(keys, c["key_id"] == keys["_dec_id"], "left")
    nonce = F.try_to_binary(c["nonce"], F.lit("base64"))
    body = F.try_to_binary(c["ciphertext"], F.lit("base64"))
    plain = F.try_aes_decrypt(F.concat(nonce, body), F.col("_dec_secret"), F.lit("GCM"), F.lit("DEFAULT"))
    df = df.withColumn("_plain", plain)
    valid = (
        c.isNotNull() & (c["algorithm"] == F.lit("aes-256-gcm")) & (c["tag_length"] == F.lit(TAG_BYTES))
        & (F.octet_length(nonce) == F.lit(NONCE_BYTES)) & body.isNotNull()
    )
    verified = (
        F.col("_plain").isNotNull()
        & (F.octet_length("_plain") == c["plaintext_size_bytes"])
        & (F.sha2(F.col("_plain"), 256) == F.lower(c["plaintext_sha256"]))
    )
    status = (
        F.when(c.isNull(), F.lit("invalid"))
        .when(F.col("_dec_secret").isNull(), F.lit("unknown_key"))
        .when(~F.coalesce(valid, F.lit(False)), F.lit("failed"))
        .when(F.coalesce(verified, F.lit(False)), F.lit("ok"))
        .otherwise(F.lit("failed"))
    )
    return (
        df.withColumn("decrypt_status", status)
        .withColumn("plaintext", F.when(F.col("decrypt_status") == "ok", F.col("_plain")))
        .drop("_plain", "_dec_id", "_dec_alg", "_dec_secret")
    )


def rekey_payloads(df: DataFrame, keyring: DataFrame, new_key_id: str) -> DataFrame:
    """Decrypt each row's ``cipher`` under its recorded key and encrypt again under ``new_key_id``.

    A fresh nonce is drawn per row.  Rows that fail to decrypt keep their old cipher; ``rekey_status``
    says ``rekeyed`` or why not.
    """
    dec = decrypt_payloads(df, keyring, "cipher").withColumnRenamed("cipher", "_old_cipher")
    pol = EncryptionPolicy(rules=(), key_id=new_key_id, encrypt_unmatched=True)
    enc = encrypt_payloads(dec, keyring, pol, plaintext="plaintext")
    ok = F.col("decrypt_status") == "ok"
    return (
        enc.withColumn("cipher", F.when(ok, F.col("cipher")).otherwise(F.col("_old_cipher")))
        .withColumn("rekey_status", F.when(ok, F.lit("rekeyed")).otherwise(F.col("decrypt_status")))
        .drop("_old_cipher", "plaintext", "encrypted", "encryption_reason")
    )
