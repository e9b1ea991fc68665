"""Wide ';'-separated spreadsheet exports of a panel, and their parser.

A sheet has a header ``Date;T1;...;Tk`` and one line per day: the date as
``d.MM.yyyy`` and one cell per ticker with a decimal comma; raw price sheets
group thousands with '.'. Lines end in a carriage return, as spreadsheet
programs write them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickcast.session import cut_lineage, group_tasks

DATE_FORMAT = "d.MM.yyyy"


def _clean(col):
    """Drop a trailing carriage return and surrounding spaces."""
    return F.trim(F.regexp_replace(col, "\r$", ""))


def parse_sheet_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split sheet lines into long values and rejected lines.

    Returns ``(values, rejects)``. ``values`` has one row per
    ``(sheet, line_no, ticker)`` of a data line: a line other than line 1 with
    as many cells as the header and a valid ``d.MM.yyyy`` first cell. A cell
    parses '.' as a thousands mark and ',' as the decimal mark; empty or 'NaN'
    gives null, other text gives null with ``parse_ok`` false. ``rejects`` has
    ``(sheet, line_no, reason)`` for every other line but line 1, reason the
    first of 'blank', 'header', 'cell_count', 'bad_date'.
    """
    df = lines.select("sheet", "line_no", _clean(F.col("line")).alias("text"))
    headers = df.where(F.col("line_no") == 1).select(
        "sheet", F.col("text").alias("header"), F.split(F.col("text"), ";").alias("head_cells")
    )
    body = df.where(F.col("line_no") != 1).join(headers, "sheet", "left")
    cells = F.transform(F.split(F.col("text"), ";"), lambda c: F.trim(c))
    body = body.withColumn("cells", cells).withColumn("ds", F.try_to_date(F.col("cells")[0], DATE_FORMAT))
    reason = (
        F.when(F.col("text") == "", F.lit("blank"))
        .when(F.col("text") == F.col("header"), F.lit("header"))
        .when(F.col("header").isNull() | (F.size("cells") != F.size("head_cells")), F.lit("cell_count"))
        .when(F.col("ds").isNull(), F.lit("bad_date"))
    )
    body = body.withColumn("reason", reason)
    rejects = body.where(F.col("reason").isNotNull()).select("sheet", "line_no", "reason")
    data = body.where(F.col("reason").isNull())
    pairs = F.arrays_zip(F.slice("head_cells", F.lit(2), F.size("head_cells")).alias("ticker"), F.slice("cells", F.lit(2), F.size("cells")).alias("cell"))
    long = data.select("sheet", "line_no", "ds", F.explode(pairs).alias("p")).select(
        "sheet", "line_no", F.trim(F.col("p.ticker")).alias("ticker"), "ds", F.col("p.cell").alias("cell")
    )
    number = F.regexp_replace(F.regexp_replace(F.col("cell"), r"\.", ""), ",", ".")
    is_number = F.col("cell").rlike(r"^[+-]?[0-9][0-9.]*(,[0-9]+)?$")
    missing = (F.col("cell") == "") | (F.col("cell") == "NaN")
    kind = (
        F.when(F.col("sheet").rlike(r"_raw(\.[A-Za-z]+)?$"), F.lit("raw"))
        .when(F.col("sheet").rlike(r"_scaled(\.[A-Za-z]+)?$"), F.lit("scaled"))
    )
    values = long.select(
        "sheet",
        kind.alias("kind"),
        "line_no",
        "ticker",
        "ds",
        F.when(is_number, number.try_cast("double")).alias("value"),
        (missing | is_number).alias("parse_ok"),
    )
    return values, rejects


def _number_text(col, pattern: str):
    """Format with ``pattern`` and swap the marks: ',' for decimals, '.' for thousands."""
    return F.translate(F.call_function("format_number", col, F.lit(pattern)), ",.", ".,")


def ticker_blocks(panel: DataFrame, max_tickers: int) -> DataFrame:
    """Each ticker's place ``_rank`` in alphabetical order and its ``block``.

    The distinct names are sorted in parts, each a range of names; a name's place is its place within its part behind
    the names of all parts before.
    """
    names = panel.select("ticker").distinct().repartitionByRange("ticker")
    names = cut_lineage(names.select("ticker", F.spark_partition_id().alias("part")))
    sizes = sorted(map(tuple, names.groupBy("part").count().collect()))  # one row for each part
    before = [(part, sum(n for _, n in sizes[:i])) for i, (part, _) in enumerate(sizes)]
    starts = panel.sparkSession.createDataFrame(before, "part int, start bigint")
    within = F.row_number().over(Window.partitionBy("part").orderBy("ticker")) - 1
    ranked = names.withColumn("_rank", within).join(F.broadcast(starts), "part").withColumn("_rank", F.col("_rank") + F.col("start"))
    return ranked.select("ticker", F.floor(F.col("_rank") / max_tickers).cast("int").alias("block"), F.col("_rank"))


def wide_blocks(panel: DataFrame, column: str, max_tickers: int) -> DataFrame:
    """Rows ``(block, ds, split, tickers, prices)`` of a long panel: ``column`` of up to ``max_tickers`` tickers a day.

    The more tickers, the more tasks gather the cells. ``panel`` should be stored, since it is read more than once.
    """
    cells = F.sort_array(F.collect_list(F.struct("_rank", "ticker", F.col(column).alias("price"))))
    dealt = panel.join(ticker_blocks(panel, max_tickers), "ticker").repartition(group_tasks(panel, "ticker"), "block", "ds")
    rows = dealt.groupBy("block", "ds", "split").agg(cells.alias("cells"))
    return rows.select("block", "ds", "split", F.col("cells.ticker").alias("tickers"), F.col("cells.price").alias("prices"))


def panel_sheet_lines(prepared: DataFrame, prefix: str = "panel", max_tickers: int = 50) -> DataFrame:
    """Render a prepared panel as sheet lines ``(sheet, line_no, line)``.

    Tickers are split into blocks of at most ``max_tickers`` columns, in ticker
    order, and each block gives a raw sheet (``value``) and a scaled sheet
    (``z``) named ``<prefix>_<block>_<raw|scaled>.csv``. Every line of one sheet
    is built inside one group of at most ``max_tickers`` cells, and all lines of
    a sheet come in one partition.
    """
    tasks = group_tasks(prepared, "ticker")  # the more tickers, the more tasks
    df = prepared.join(ticker_blocks(prepared, max_tickers), "ticker").repartition(tasks, "block", "ds")
    cells = df.select(
        "block",
        "ds",
        "ticker",
        "_rank",
        F.array(
            F.struct(F.lit("raw").alias("scale"), F.coalesce(_number_text(F.col("value"), "#,##0.##########"), F.lit("")).alias("cell")),
            F.struct(F.lit("scaled").alias("scale"), F.coalesce(_number_text(F.col("z"), "0.################"), F.lit("")).alias("cell")),
        ).alias("cells"),
    ).select("block", "ds", "ticker", "_rank", F.inline("cells"))
    sheet = F.format_string(f"{prefix}_%03d_%s.csv", F.col("block"), F.col("scale"))
    rows = cells.groupBy("block", "scale", "ds").agg(
        F.sort_array(F.collect_list(F.struct("_rank", "cell"))).alias("cells")
    )
    data = rows.select(
        sheet.alias("sheet"),
        "ds",
        F.concat_ws(";", F.date_format("ds", DATE_FORMAT), F.concat_ws(";", F.col("cells.cell"))).alias("body"),
    )
    heads = (
        cells.select("block", "scale", "ticker", "_rank")
        .distinct()
        .groupBy("block", "scale")
        .agg(F.sort_array(F.collect_list(F.struct("_rank", "ticker"))).alias("ts"))
        .select(sheet.alias("sheet"), F.lit(None).cast("date").alias("ds"), F.concat_ws(";", F.lit("Date"), F.col("ts.ticker")).alias("body"))
    )
    w = Window.partitionBy("sheet").orderBy(F.col("ds").asc_nulls_first())
    return data.unionByName(heads).repartition(tasks, "sheet").select(
        "sheet", F.row_number().over(w).cast("int").alias("line_no"), F.concat(F.col("body"), F.lit("\r")).alias("line")
    )
