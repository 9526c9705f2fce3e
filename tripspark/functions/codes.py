"""Decoders for the text vendor and payment codes of the earliest yellow layout.

Both are map lookups on the lower-cased text, so they stay inside whole-stage codegen. Case is
ignored but white space is not: ``'VTS '`` and ``' csh'`` decode to null, as do long forms.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text payment codes and their integer codes: card, cash, no charge, dispute, unknown.
PAYMENT_CODES = {"crd": 1, "csh": 2, "noc": 3, "dis": 4, "unk": 5}

# Text vendor codes and their integer codes.
VENDOR_CODES = {"cmt": 1, "vts": 2, "dds": 3}


def _lookup(codes: dict[str, int], c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    table = F.create_map(*[x for k, v in codes.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(table, F.lower(col)).cast("int")


def decode_payment_type(c: str | Column, codes: dict[str, int] = PAYMENT_CODES) -> Column:
    """Integer payment code of a text code; null when unknown or null."""
    return _lookup(codes, c)


def decode_vendor(c: str | Column, codes: dict[str, int] = VENDOR_CODES) -> Column:
    """Integer vendor code of a text code; null when unknown or null."""
    return _lookup(codes, c)
