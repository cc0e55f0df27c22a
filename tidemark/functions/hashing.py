"""The three MD5 row-hash recipes of the staging tables.

Each takes member texts in table column order (see ``functions.jsontext``) and
returns lower-case hex MD5 of their UTF-8 concatenation.

* plain      no separator; null and absent members contribute nothing.
* delimited  joined by ``|``; null and absent members contribute ``None``.
* presence   no separator; an absent member contributes nothing, a JSON null
             contributes ``None``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NONE_TEXT = "None"


def hash_plain(parts: Sequence[Column]) -> Column:
    return F.md5(F.concat_ws("", *parts))


def hash_delimited(parts: Sequence[Column]) -> Column:
    return F.md5(F.concat_ws("|", *[F.coalesce(p, F.lit(NONE_TEXT)) for p in parts]))


def hash_presence(parts: Sequence[tuple[Column, Column]]) -> Column:
    """``parts`` holds ``(present, text)`` pairs per member."""
    pieces = [F.when(~present, F.lit("")).otherwise(F.coalesce(text, F.lit(NONE_TEXT)))
              for present, text in parts]
    return F.md5(F.concat(*pieces))
