"""Text normalisation that Spark has no built-in for.

Spark has no Unicode normalisation function, so the title key used to find
look-alike titles runs as a vectorised pandas UDF. It is applied to distinct
titles only, never to whole lines.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF, so Python workers need not have the
# package installed (deployments that install it lose nothing).
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The Unicode White_Space characters (the same set as markup.WHITE_SPACE_CLASS).
WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def normalized_title(title: str | None) -> str | None:
    """NFC form, outer white space removed, then default (locale-free) lower case."""
    if title is None:
        return None
    return unicodedata.normalize("NFC", title).strip(WHITE_SPACE).lower()


@F.pandas_udf(T.StringType())
def title_key(titles: pd.Series) -> pd.Series:
    """Vectorised `normalized_title` over a batch of titles."""
    return titles.map(normalized_title)
