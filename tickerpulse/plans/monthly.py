"""A stored monthly mention table maintained by merging one month at a time.

Each month is a part of its own, so a merge writes only that month's files. A merge that dies half
way leaves the table as it was, and a month merged twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerpulse.plans.study import NewsStudy
from tickerpulse.sources.parted import PART, PartedTable

MONTHLY_SCHEMA = T.StructType([
    T.StructField("entity", T.StringType()),
    T.StructField("month", T.DateType()),
    T.StructField("n", T.LongType()),
])


class MonthlyMentionTable(PartedTable):
    def __init__(self, study: NewsStudy, name: str = "monthly_mentions_table"):
        super().__init__(study.store, name, MONTHLY_SCHEMA)
        self.study = study

    def merge_month(self, month_start: str) -> DataFrame:
        """Replace the keys of the month starting on ``month_start`` with fresh counts."""
        month = F.lit(month_start).cast("date")
        fresh = (self.study.tags().where((F.col("publish_date") >= month) & (F.col("publish_date") < F.add_months(month, 1)))
                 .groupBy("entity", F.trunc("publish_date", "month").alias("month"))
                 .agg(F.count("*").alias("n")))
        self.replace(fresh.withColumn(PART, F.lit(month_start)), [month_start])
        return self.current()
