"""Plan text normalization.

Plans are typed by hand, so one plan shows up as ``Monthly``, `` monthly``,
``MONTHLY`` or full-width ``ｍonthly``.  The normalized key is the text after
Unicode NFKC, with outer white space removed (tabs and no-break spaces too),
lower-cased, and with each inner run of spaces or hyphens turned into one
underscore.  There is no translation: ``mensual`` stays unmatched.

Spark has no NFKC function, so the key is computed by an Arrow-batched pandas
UDF.  It is only ever applied to *distinct* raw plan texts (see
:func:`retentio.operators.plans.plan_code_lookup`), never per subscription row.
"""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_INNER_SEPARATORS = re.compile(r"[ \-]+")

# Ship this module's functions to Python workers by value, so the UDFs below run
# on executors where this package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normalize_plan(text: str | None) -> str | None:
    """The normalized plan key of one raw plan text."""
    if text is None:
        return None
    folded = unicodedata.normalize("NFKC", text).strip().lower()
    return _INNER_SEPARATORS.sub("_", folded)


@F.pandas_udf(StringType())
def normalize_plan_udf(texts: pd.Series) -> pd.Series:
    """Vectorized :func:`normalize_plan` over a batch of plan texts."""
    return texts.map(normalize_plan, na_action="ignore")
