"""Text without the usual disguises of a word: full-width letters, accents, invisible characters, odd spacing."""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

#: Runs of characters with the Unicode property White_Space.
BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def undisguised(text: str) -> str:
    """``text`` decomposed (NFKD), without marks (Mn) and format characters (Cf), case-folded, each run of blanks one space."""
    if not text.isascii():
        text = "".join(c for c in unicodedata.normalize("NFKD", text) if unicodedata.category(c) not in ("Mn", "Cf"))
    return BLANKS.sub(" ", text.casefold())


@F.pandas_udf(ArrayType(StringType()))
def undisguised_strings(batch: pd.Series) -> pd.Series:
    """Every non-null string of an ``array<string>`` without its disguise."""
    return batch.map(lambda strings: [undisguised(s) for s in strings if s is not None] if strings is not None else [])


# Executors need pandas, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
