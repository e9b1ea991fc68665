"""Jobs over exported wide panel sheets: parsing them back into a long table, and their malformed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickcast.operators.sheets import parse_sheet_lines
from tickcast.session import work_dir
from tickcast.sources import read_sheet_lines
from tickcast.sources.sinks import write_parquet


def ingest_panel_sheets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Long ``(sheet, kind, line_no, ticker, ds, value, parse_ok)`` rows of every data line.

    Malformed lines are written with their sheet, line number and reason to
    ``<out>/quarantine``; the values go to ``<out>/values`` and are returned.
    """
    out_dir = out_dir or work_dir(spark, "ingest_panel_sheets")
    values, rejects = parse_sheet_lines(read_sheet_lines(spark, data_dir))
    write_parquet(rejects, f"{out_dir}/quarantine")
    return write_parquet(values, f"{out_dir}/values")


_JUDGED_CTE = r"""
cleaned AS (SELECT sheet, line_no, trim(regexp_replace(line, '\r$', '')) AS text FROM sheet_lines),
heads AS (SELECT sheet, text AS header, string_split(text, ';') AS head_cells FROM cleaned WHERE line_no = 1),
body AS (
  SELECT c.sheet, c.line_no, c.text, h.header, h.head_cells,
         list_transform(string_split(c.text, ';'), lambda x: trim(x)) AS cells
  FROM cleaned c LEFT JOIN heads h USING (sheet) WHERE c.line_no <> 1
),
judged AS (
  SELECT *, try_strptime(cells[1], '%d.%m.%Y')::DATE AS ds,
         CASE WHEN text = '' THEN 'blank'
              WHEN text = header THEN 'header'
              WHEN header IS NULL OR len(cells) <> len(head_cells) THEN 'cell_count'
              WHEN NOT regexp_full_match(cells[1], '[0-9]{1,2}\.[0-9]{2}\.[0-9]{4}')
                   OR try_strptime(cells[1], '%d.%m.%Y') IS NULL THEN 'bad_date'
         END AS reason
  FROM body
)"""

SHEET_LINE_REJECTS_SQL = f"WITH {_JUDGED_CTE[1:]}\nSELECT sheet, line_no, reason FROM judged WHERE reason IS NOT NULL"


def sheet_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed sheet lines with the first reason that applies: blank, header, cell_count or bad_date."""
    _, rejects = parse_sheet_lines(read_sheet_lines(spark, data_dir))
    return rejects


INGEST_PANEL_SHEETS_SQL = rf"""WITH {_JUDGED_CTE[1:]},
cells AS (
  SELECT sheet, line_no, ds, trim(unnest(head_cells[2:])) AS ticker, unnest(cells[2:]) AS cell
  FROM judged WHERE reason IS NULL
)
SELECT sheet, CASE WHEN regexp_matches(sheet, '_raw(\.[A-Za-z]+)?$') THEN 'raw'
                   WHEN regexp_matches(sheet, '_scaled(\.[A-Za-z]+)?$') THEN 'scaled' END AS kind,
       line_no, ticker, ds,
       CASE WHEN regexp_full_match(cell, '[+-]?[0-9][0-9.]*(,[0-9]+)?')
            THEN TRY_CAST(replace(replace(cell, '.', ''), ',', '.') AS DOUBLE) END AS value,
       cell = '' OR cell = 'NaN' OR regexp_full_match(cell, '[+-]?[0-9][0-9.]*(,[0-9]+)?') AS parse_ok
FROM cells"""
