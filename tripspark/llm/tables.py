"""Small helpers the corpus operators share."""

from __future__ import annotations

from collections.abc import Hashable, Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripspark.session import work_folder

WORD = r"[^\x20\x09-\x0D]+"
"""A word: a run of anything but ASCII white space."""


def settle(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later jobs then start from stored rows: they do not repeat the work, and a lost executor
    costs only the tasks it was running.
    """
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def id_remainder(doc_id: Column, parts: int) -> Column:
    """crc32 of the id written as text, modulo ``parts``; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts


def number(values: Iterable[Hashable], seen: dict[Hashable, int] | None = None) -> tuple[np.ndarray, list]:
    """A number for each value, equal ones alike, and the distinct values in order of appearance.

    ``seen`` holds numbers given earlier and takes the new ones. Unlike the factorisation in
    pandas, this tells texts apart that differ only after a zero character.
    """
    seen = {} if seen is None else seen
    codes = np.array([seen.setdefault(v, len(seen)) for v in values], np.int64)
    return codes, list(seen)
