"""Key expressions: natural keys as text and stable UUID surrogates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_text(column: str | Column) -> Column:
    """A natural key as text: integers in plain digits, strings unchanged."""
    c = F.col(column) if isinstance(column, str) else column
    return c.cast("string")


def uuid_from_hex(hex32: Column) -> Column:
    """Format 32 hexadecimal digits as an 8-4-4-4-12 UUID string.

    ``hex32`` stands only once in the expression.  Spark would compute a digest
    again for each place it stands in, where the key is needed for some rows only.
    """
    return F.regexp_replace(hex32, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")


# In front of a packed text that is no UUID; longer than a packed UUID, so the two can't be confused.
_OTHER_TEXT = bytearray(17)
_UUID = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def packed_key(column: str) -> Column:
    """A surrogate key as 16 bytes, less than half of its text, for rows that are shuffled.

    :func:`unpacked_key` returns the same text, also for keys of other forms.
    """
    text = F.col(column)
    other = F.concat(F.lit(_OTHER_TEXT), text.cast("binary"))
    return F.when(text.rlike(_UUID), F.unhex(F.replace(text, F.lit("-"), F.lit("")))).otherwise(other)


def unpacked_key(column: str) -> Column:
    """The text of a key packed by :func:`packed_key`."""
    key = F.col(column)
    other = F.substring(key, len(_OTHER_TEXT) + 1, 2**31 - 1).cast("string")
    return F.when(F.length(key) == 16, uuid_from_hex(F.lower(F.hex(key)))).otherwise(other)


def surrogate_key(entity: str, key: str | Column) -> Column:
    """UUID surrogate for a natural key of ``entity``.

    The value is the MD5 digest of ``'<entity>:<key as text>'`` laid out as a
    UUID, so the same key gets the same surrogate in every run, whatever the
    order, partitioning or extract in which it first arrives, and it can be
    recomputed anywhere without a lookup table.  A NULL key gets NULL.
    """
    text = key_text(key)
    return F.when(text.isNotNull(), uuid_from_hex(F.md5(F.concat(F.lit(entity + ":"), text))))


def own_key(column: str, entity: str, key: str) -> Column:
    """A row's packed surrogate where it isn't the one of its natural ``key``; NULL where it is, or isn't stored.

    Surrogates are random text that hardly compresses, so rows that keep their
    natural key are stored and shuffled without them; :func:`with_own_key`
    returns the surrogate.  Only rows taken over from elsewhere have others.
    """
    other = F.col(column).isNotNull() & ~F.col(column).eqNullSafe(surrogate_key(entity, key))
    return F.when(other, packed_key(column))


def with_own_key(column: str, entity: str, key: str) -> Column:
    """The surrogate that :func:`own_key` left out or packed into ``column``."""
    return F.coalesce(unpacked_key(column), surrogate_key(entity, key))
