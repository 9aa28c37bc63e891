"""Column encryption of personal data with AES-256-GCM, as one-line base64 text.

The key travels as a column of a one-row frame read from a key file, never as a literal, so
it does not appear in query plans or logs. Every value gets a fresh random nonce (GCM mode of
``aes_encrypt``), so encrypting a value twice gives different text.
"""

from __future__ import annotations

import base64
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.operators.scalars import with_scalars

KEY_BYTES = 32
PII_COLUMNS = ["patient_name", "phone", "email", "address"]


def write_key_file(spark: SparkSession, path: str, key: bytes | None = None) -> str:
    """Write a new (or given) 32-byte key as base64 text readable only by its owner.

    The path may be in any store that Spark reads. An existing file is never replaced.
    """
    key = os.urandom(KEY_BYTES) if key is None else key
    if len(key) != KEY_BYTES:
        raise ValueError("the key must be 32 bytes")
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.create(target, False)
    fs.setPermission(target, jvm.org.apache.hadoop.fs.permission.FsPermission("600"))
    stream.write(bytearray(base64.b64encode(key)))
    stream.close()
    return path


def read_key(spark: SparkSession, path: str) -> DataFrame:
    """A one-row frame with the binary key column ``_key`` read from a key file.

    Raises unless the file holds one key of 32 bytes: no row may be dropped for want of a key.
    """
    key = (spark.read.text(path).where(F.length(F.trim("value")) > 0)
           .select(F.try_to_binary(F.trim("value"), F.lit("base64")).alias("_key")))
    if [r["n"] for r in key.select(F.octet_length("_key").alias("n")).take(2)] != [KEY_BYTES]:
        raise ValueError(f"{path} must hold one base64 key of {KEY_BYTES} bytes")
    return key


def encrypt_columns(df: DataFrame, cols: list[str], key: DataFrame) -> DataFrame:
    """Replace each listed column by base64 AES-GCM ciphertext of its UTF-8 bytes; null stays null."""
    keyed = with_scalars(df, key)
    enc = {c: F.regexp_replace(F.base64(F.aes_encrypt(F.col(c).cast("binary"), F.col("_key"), F.lit("GCM"))),
                               r"[\r\n]", "") for c in cols}
    return keyed.select(*[enc[c].alias(c) if c in enc else F.col(c) for c in df.columns])


def decrypt_columns(df: DataFrame, cols: list[str], key: DataFrame) -> DataFrame:
    """The inverse of :func:`encrypt_columns`; a wrong key, bad base64 or altered text gives null."""
    keyed = with_scalars(df, key)
    dec = {c: F.try_aes_decrypt(F.try_to_binary(F.col(c), F.lit("base64")), F.col("_key"), F.lit("GCM"))
           .cast("string") for c in cols}
    return keyed.select(*[dec[c].alias(c) if c in dec else F.col(c) for c in df.columns])
