"""Logins: hashing a secret the way registration stores it.

Registration keeps an unsalted SHA-1 digest of the secret as 40 lower-case
hex digits.  That is kept for compatibility with stored logins and is not a
fit way to protect real passwords.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def secret_hash(secret: Column) -> Column:
    """SHA-1 of the secret's UTF-8 bytes as 40 lower-case hex digits."""
    return F.sha1(secret.cast("binary"))


def login_hashes(shoppers: DataFrame, secret: Column | None = None) -> DataFrame:
    """shopper_id, hash, matches for every shopper with a username.

    ``secret`` defaults to the username itself; ``matches`` compares the hash
    with the stored one ignoring case and is NULL when nothing is stored.
    """
    secret = F.col("username") if secret is None else secret
    hashed = shoppers.where(F.col("username").isNotNull()).select(
        "shopper_id", secret_hash(secret).alias("hash"), "password_hash")
    return hashed.select("shopper_id", "hash",
                         (F.col("hash") == F.lower(F.col("password_hash"))).alias("matches"))


LOGIN_HASHES_SQL = """
SELECT shopper_id, sha1(username) AS hash, sha1(username) = lower(password_hash) AS matches
FROM shoppers WHERE username IS NOT NULL
"""
