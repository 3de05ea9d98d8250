"""Law pages: HTML table rows, footnote markers, robots rules and positional state labels.

HTML is parsed on executors by a vectorised (Arrow-batched) pandas UDF with the
standard-library parser; everything after parsing is built-in Spark.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake.functions.labels import STATE_NAMES
from roadlake.functions.lenient import strip_text

ROWS_TYPE = T.ArrayType(T.ArrayType(T.StringType()))
#: Bytes of pages handed to a Python worker at once, so that its memory doesn't grow with the number of pages.
BATCH_BYTES = 4 << 20


class _FirstTableRows(HTMLParser):
    """Collects the td texts of every tr of the first table element of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.rows: list[list[str]] | None = None
        self._depth = 0
        self._done = False
        self._cell: list[str] | None = None

    def parse_marked_section(self, i, report=1):
        """Skip a ``<![`` section up to its first ``>``, as browsers do, whatever its keyword."""
        end = self.rawdata.find(">", i + 3)
        return end + 1 if end >= 0 else -1

    def _close_cell(self) -> None:
        if self._cell is not None and self.rows:
            self.rows[-1].append("".join(self._cell))
        self._cell = None

    def handle_starttag(self, tag, attrs):
        if self._done:
            return
        if tag == "table":
            if self.rows is None:
                self.rows = []
            self._depth += 1
        elif self._depth == 0:
            return
        elif tag == "tr":
            self._close_cell()
            self.rows.append([])
        elif tag in ("td", "th"):
            self._close_cell()
            if tag == "td" and self.rows:
                self._cell = []

    def handle_endtag(self, tag):
        if self._done or self._depth == 0:
            return
        if tag in ("td", "th", "tr"):
            self._close_cell()
        elif tag == "table":
            self._close_cell()
            self._depth -= 1
            if self._depth == 0:
                self._done = True

    def handle_data(self, data):
        if self._cell is not None:
            piece = data.strip()
            if piece:
                self._cell.append(piece)


def parse_first_table(html: str | None) -> list[list[str]] | None:
    """Rows (lists of td texts) of the first table, header row included; None without a table."""
    if html is None:
        return None
    p = _FirstTableRows()
    p.feed(html)
    p.close()
    p._close_cell()
    return p.rows


@F.pandas_udf(ROWS_TYPE)
def _table_rows(html: pd.Series) -> pd.Series:
    return html.map(parse_first_table)


# Declared non-deterministic so the optimizer evaluates the parse once, where
# it is written, instead of copying its NULL test below earlier joins.
_table_rows_udf = _table_rows.asNondeterministic()


@F.udtf(returnType="page_id bigint, row_index int, cells array<string>")
class HtmlTableRows:
    """``html_table_rows(TABLE(pages))``: the rows of each page's first table after its header, as ``html_table_rows`` gives them."""

    def eval(self, page):
        if page["status"] == 200:
            for i, cells in enumerate((parse_first_table(page["html"]) or [])[1:]):
                yield page["page_id"], i, cells


def html_table_rows(pages: DataFrame) -> DataFrame:
    """(page_id, row_index, cells) for each tr of a page's first table after its header row.

    Only pages with status 200 and a body are parsed. ``row_index`` comes from
    the parser's row order, never from partition order. Other page columns
    (such as ``fetched_at``) are carried along, so no join back is needed.
    """
    pages.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    ok = pages.where((F.col("status") == 200) & F.col("html").isNotNull())
    keep = [c for c in ok.columns if c not in ("html", "status", "url")]
    parsed = ok.select(*keep, _table_rows_udf("html").alias("rows")).where(F.col("rows").isNotNull())
    exploded = parsed.select(*keep, F.posexplode("rows").alias("pos", "cells"))
    return (exploded.where(F.col("pos") >= 1)
            .select(*keep, (F.col("pos") - 1).cast("int").alias("row_index"), "cells"))


FOOTNOTE = r"Footnote([0-9]+)"


def split_footnotes(rows: DataFrame) -> DataFrame:
    """Move 'Footnote<n>' markers of the two law texts into a ', '-joined footnote list."""
    t1 = F.coalesce(F.try_element_at("cells", F.lit(1)), F.lit(""))
    t2 = F.coalesce(F.try_element_at("cells", F.lit(2)), F.lit(""))
    notes = F.concat(F.regexp_extract_all(t1, F.lit(FOOTNOTE), 1), F.regexp_extract_all(t2, F.lit(FOOTNOTE), 1))
    keep = [c for c in rows.columns if c not in ("cells",)]
    return rows.select(
        *keep,
        strip_text(F.regexp_replace(t1, FOOTNOTE, "")).alias("required_to_wear_helmet"),
        strip_text(F.regexp_replace(t2, FOOTNOTE, "")).alias("motorcycle_type_vehicles_not_covered"),
        F.array_join(notes, ", ").alias("footnotes"),
    )


def label_rows_by_position(rows: DataFrame, width: int = 2, labels=STATE_NAMES) -> DataFrame:
    """Keep rows of exactly ``width`` cells and give row i the i-th label.

    A dropped row still uses up its position, so one extra row shifts every
    later label. The labels are a constant array, so no join is needed.
    """
    names = F.array(*[F.lit(s) for s in labels])
    kept = rows.where((F.size("cells") == width) & (F.col("row_index") < len(labels)))
    cols = [c for c in rows.columns if c != "cells"]
    return kept.select(*cols, F.element_at(names, F.col("row_index") + 1).alias("state"), "cells")


def robots_rules(robots: DataFrame) -> DataFrame:
    """Distinct (origin, prefix) of the 'disallow:' lines of readable robots files.

    User-agent groups, Allow lines, wildcards and comments are not interpreted.
    """
    ok = robots.where((F.col("status") == 200) & F.col("body").isNotNull())
    lines = ok.select("origin", F.explode(F.split("body", r"\r\n|\r|\n")).alias("line"))
    line = strip_text("line")
    rules = (lines.select("origin", line.alias("line"))
             .where(F.lower("line").startswith("disallow:"))
             .select("origin", strip_text(F.expr("substring(line, instr(line, ':') + 1)")).alias("prefix")))
    return rules.where(F.col("prefix") != "").distinct()


# Largest rules table sent whole to every task; beyond it both sides shuffle on the origin.


def url_origin(url) -> F.Column:
    """Scheme, '://' and authority of a URL."""
    u = F.col(url) if isinstance(url, str) else url
    return F.concat(F.try_parse_url(u, F.lit("PROTOCOL")), F.lit("://"), F.try_parse_url(u, F.lit("AUTHORITY")))


def robots_filter(pages: DataFrame, robots: DataFrame) -> DataFrame:
    """(page_id, url, allowed): a page is refused when its url starts with its origin plus a disallowed prefix.

    The rules table has a few lines per origin and is joined on the origin.
    Adaptive execution broadcasts it by its measured size, and else splits the
    partition of a host that serves most pages.
    """
    rules = robots_rules(robots)
    p = pages.select("page_id", "url", url_origin("url").alias("origin"))
    cond = (p["origin"] == rules["origin"]) & p["url"].startswith(F.concat(rules["origin"], rules["prefix"]))
    blocked = p.join(rules, cond, "left_semi").select("page_id").withColumn("blocked", F.lit(True))
    return (p.join(blocked, "page_id", "left")
            .select("page_id", "url", F.col("blocked").isNull().alias("allowed")))
