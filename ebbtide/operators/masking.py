"""Replacements for personal values that only the holder of a secret can compute.

Equal values of a column name have equal replacements in every table, so joins,
groups and copies stay as they were. Nothing can be turned back without the
secret. It is part of the query plan: keep event logs of such jobs as safe as
the secret itself.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rounds in which the halves of an id are mixed.
ROUNDS = 6
_HALF = (1 << 32) - 1


def _keyed(secret: str, purpose: str, value: Column) -> Column:
    """A digest of a value in hex; hashed twice with the secret, so that it can't be continued either."""
    inner = F.sha2(F.concat(F.lit(f"{secret}\0{purpose}\0"), value), 256)
    return F.sha2(F.concat(F.lit(f"{secret}\0"), inner), 256)


def masked_text(secret: str, name: str, value: Column) -> Column:
    """The replacement of a text in the column ``name``: 64 hex digits; null stays null."""
    return _keyed(secret, name, value)


def masked_id(secret: str, name: str, value: Column) -> Column:
    """The replacement of an id in the column ``name``: another ``bigint``, different for different ids.

    The halves of the id take turns in changing each other by a keyed digest
    (a Feistel network), which maps no two ids to one.
    """
    left, right = F.shiftrightunsigned(value, 32), value.bitwiseAND(F.lit(_HALF))
    for turn in range(ROUNDS):
        digest = F.conv(F.substring(_keyed(secret, f"{name}\0{turn}", right.cast("string")), 1, 8), 16, 10).cast("bigint")
        left, right = right, left.bitwiseXOR(digest)
    return F.shiftleft(left, 32).bitwiseOR(right)


def mask(df: DataFrame, secret: str, masked: Collection[str], emptied: Collection[str] = ()) -> DataFrame:
    """``df`` with every column of ``masked`` replaced and every one of ``emptied`` null; types and all else stay."""
    if not secret:
        raise ValueError("masking needs a secret")
    out = []
    for field in df.schema.fields:
        value = F.col(field.name)
        if field.name in emptied:
            value = F.lit(None).cast(field.dataType)
        elif field.name in masked:
            replace = masked_text if isinstance(field.dataType, T.StringType) else masked_id
            value = replace(secret, field.name, value).cast(field.dataType)
        out.append(value.alias(field.name))
    return df.select(*out)
