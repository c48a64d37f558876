"""HTML rendering for the summary report. Values are preformatted and only escaped here."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from html import escape
from typing import NamedTuple

_PAGE_CSS = """
body { font: 15px/1.5 system-ui, sans-serif; max-width: 64rem; margin: 2rem auto; padding: 0 1rem }
dl { display: flex; flex-wrap: wrap; gap: 1rem 3rem }
dd { margin: 0; font-size: 1.6rem }
table { border-collapse: collapse; width: 100%; font-variant-numeric: tabular-nums }
th, td { border-bottom: 1px solid silver; padding: .3rem .6rem; text-align: right }
"""


class Table(NamedTuple):
    title: str
    columns: Sequence[str]
    rows: Sequence[Sequence[str]]


def render_summary_page(
    metrics: Mapping[str, str], tables: Iterable[Table], run_time: datetime
) -> str:
    """Render a self-contained HTML page with the headline metrics and the given tables."""
    return "\n".join(
        [
            "<!doctype html>",
            '<html lang="en">',
            '<head><meta charset="utf-8"><title>Sales summary</title>',
            f"<style>{_PAGE_CSS}</style></head>",
            "<body>",
            "<h1>Sales summary</h1>",
            f"<p>Run of {run_time:%Y-%m-%d %H:%M:%S}</p>",
            "<dl>",
            *[
                f"<div><dt>{escape(_format_column_label(name))}</dt><dd>{escape(value)}</dd></div>"
                for name, value in metrics.items()
            ],
            "</dl>",
            *map(_render_section, tables),
            "</body>",
            "</html>",
        ]
    )


def _render_section(table: Table) -> str:
    heading = f"<h2>{escape(table.title)}</h2>"
    if not table.rows:
        return f"{heading}\n<p>Nothing to report.</p>"
    rows = [
        _row("th", map(_format_column_label, table.columns)),
        *[_row("td", row) for row in table.rows],
    ]
    return "\n".join([heading, "<table>", *rows, "</table>"])


def _row(tag: str, cells: Iterable[str]) -> str:
    return (
        "<tr>" + "".join(f"<{tag}>{escape(cell)}</{tag}>" for cell in cells) + "</tr>"
    )


def _format_column_label(column: str) -> str:
    return column.replace("_", " ").capitalize()
