"""Default parameters of the packaged jobs, and report subjects chosen from data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.functions import measures as M

# Reference date of the recent-window reports: the day after the last month
# of deals the store covers. Jobs take it as an argument; this is the default.
AS_OF = dt.date(2026, 7, 1)

# Search term of the packaged company search ("construction" in Uzbek).
SEARCH_TERM = "qurilish"


def report_subjects(companies: DataFrame, n: int = 3) -> list[str]:
    """The focal company and its peers: the ``n`` contractors with the most
    stored wins, ties by STIR. Only ``n`` keys reach the driver."""
    rows = (companies.where((F.col("total_wins") > 0) & M.is_contractor())
            .orderBy(F.col("total_wins").desc(), F.col("stir").asc())
            .limit(n).select("stir").collect())
    return [r[0] for r in rows]
