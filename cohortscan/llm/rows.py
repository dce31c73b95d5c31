"""Documents told apart by row, as their ids may be missing or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.session import stored


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` as one column ``doc``, so that no name clashes, and a ``row`` number.

    The rows are stored, so the numbers are the same whenever they are read.
    """
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")))
