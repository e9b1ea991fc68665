"""Work on whole groups is spread over tasks by the number of groups."""

import re

from pyspark.sql import functions as F

from tickcast.operators.sheets import panel_sheet_lines, wide_blocks
from tickcast.session import spread_groups


def test_more_groups_take_more_tasks(spark):
    rows = spark.range(9000).select((F.col("id") % 3000).alias("series"))
    few = spread_groups(rows.where("series < 20"), "series", 10).rdd.getNumPartitions()
    assert spread_groups(rows, "series", 10).rdd.getNumPartitions() == 300 > few
    assert spread_groups(rows, "series", 10, keys_of=rows.where("series < 1000")).rdd.getNumPartitions() == 100


def five_thousand_series(spark):
    days = F.explode(F.sequence(F.lit(0), F.lit(9))).alias("t")
    panel = spark.range(5000).select(F.col("id").cast("string").alias("ticker"), days)
    panel = panel.select("ticker", "t", F.date_add(F.lit("2019-01-01").cast("date"), F.col("t")).alias("ds"), F.sin(F.col("t") * F.col("t")).alias("z"))
    return panel.select("*", F.col("z").alias("value"), F.when(F.col("t") < 8, "train").otherwise("test").alias("split"))


def tasks_of_shuffles(df, by):
    """Numbers of partitions of the shuffles whose keys begin with ``by``."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return set(re.findall(rf"hashpartitioning\({by}#.*?, (\d+)\)", plan))


def test_wide_layouts_take_more_tasks_with_more_series(spark):
    panel = five_thousand_series(spark)
    assert tasks_of_shuffles(wide_blocks(panel, "value", 50), "block") == {"100"}
    assert tasks_of_shuffles(panel_sheet_lines(panel), "sheet") == {"100"}
