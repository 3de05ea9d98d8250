"""Law-page parsing, footnotes, robots rules and positional labels."""

import datetime as dt
import html as htmllib
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from roadlake.functions.labels import STATE_NAMES
from roadlake.operators import web
from roadlake.plans import laws
from roadlake.session import fresh_dir


def _pages(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, url string, fetched_at timestamp, status int, html string")


def brute_rows(doc):
    """Independent statement of the table rule with regular expressions (no nested tables)."""
    if doc is None:
        return None
    m = re.search(r"<table\b[^>]*>(.*?)</table\s*>", doc, re.S | re.I)
    if not m:
        return None
    out = []
    for tr in re.split(r"<tr\b[^>]*>", m.group(1), flags=re.I)[1:]:
        cells = []
        for td in re.findall(r"<td\b[^>]*>(.*?)(?=<td\b|<th\b|</td\s*>|</tr\s*>|$)", tr, re.S | re.I):
            pieces = [htmllib.unescape(p).strip() for p in re.split(r"<[^>]*>", td)]
            cells.append("".join(p for p in pieces if p))
        out.append(cells)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_table_rows_match_brute_force(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    pages = spark.read.parquet(f"{base}/law_pages.parquet").toPandas()
    want = set()
    for r in pages.itertuples():
        if r.status != 200 or r.html is None:
            continue
        rows = brute_rows(r.html)
        for i, cells in enumerate((rows or [])[1:]):
            want.add((r.page_id, i, tuple(cells)))
    got = {(r.page_id, r.row_index, tuple(r.cells)) for r in laws.html_table_rows(spark, base).collect()}
    assert got == want


def test_first_table_only_td_cells_and_entities(spark):
    # Made-up page markup for the test.
    doc = ("<p>x</p><table><tr><th>S</th><th>A</th></tr>"
           "<tr><th>Alabama</th><td> Riders &amp; passengers<sup>Footnote3</sup> </td><td>\n Mopeds </td></tr>"
           "<tr><td></td></tr><tr><th>only th</th></tr></table><table><tr><td>later</td></tr></table>")
    df = _pages(spark, [(1, "https://a.example/x", None, 200, doc), (2, "https://a.example/y", None, 200, "<p>none</p>"),
                        (3, "https://a.example/z", None, 404, doc), (4, "https://a.example/w", None, 200, None)])
    rows = sorted((r.page_id, r.row_index, list(r.cells)) for r in web.html_table_rows(df).collect())
    assert rows == [(1, 0, ["Riders & passengersFootnote3", "Mopeds"]), (1, 1, [""]), (1, 2, [])]


def test_split_footnotes_example(spark):
    df = spark.createDataFrame([(1, 0, ["17 and youngerFootnote3", "MopedsFootnote3Footnote12"]), (1, 1, ["x"]),
                                (1, 2, [])], "page_id bigint, row_index int, cells array<string>")
    got = {r.row_index: (r.required_to_wear_helmet, r.motorcycle_type_vehicles_not_covered, r.footnotes)
           for r in web.split_footnotes(df).collect()}
    assert got == {0: ("17 and younger", "Mopeds", "3, 3, 12"), 1: ("x", "", ""), 2: ("", "", "")}


def test_labels_by_position_shift(spark):
    df = spark.createDataFrame([(1, 0, ["a", "b"]), (1, 1, ["a", "b", "c"]), (1, 2, ["a", "b"]),
                                (1, 51, ["a", "b"])], "page_id bigint, row_index int, cells array<string>")
    got = [(r.row_index, r.state) for r in web.label_rows_by_position(df).orderBy("row_index").collect()]
    assert got == [(0, "Alabama"), (2, "Arizona")]
    assert STATE_NAMES[8] == "District of Columbia" and STATE_NAMES[50] == "Wyoming" and len(STATE_NAMES) == 51


def test_robots_rules_and_filter(spark):
    # Invented robots files and URLs for the test.
    robots = spark.createDataFrame([
        ("https://a.example", 200, "User-agent: other\r\nDisallow: /a\r\nDISALLOW:\r\nAllow: /\r\n"),
        ("https://b.example", 404, "Disallow: /"),
        ("https://c.example", 200, None),
        ("https://d.example", 200, "disallow: /x # note\n"),
    ], "origin string, status int, body string")
    rules = {(r.origin, r.prefix) for r in web.robots_rules(robots).collect()}
    assert rules == {("https://a.example", "/a"), ("https://d.example", "/x # note")}
    pages = spark.createDataFrame([(1, "https://a.example/ab"), (2, "https://a.example/b"), (3, "https://b.example/a"),
                                   (4, "https://c.example/a"), (5, "https://e.example/a"),
                                   (6, "https://d.example/x")], "page_id bigint, url string")
    got = {r.page_id: r.allowed for r in web.robots_filter(pages, robots).collect()}
    assert got == {1: False, 2: True, 3: True, 4: True, 5: True, 6: True}


def test_current_laws_pick_latest_usable_page_lower_cased(spark):
    # Made-up law pages for the test.
    table = ("<table><tr><th>h</th></tr>" + "".join(
        f"<tr><th>s</th><td>Rule {i}Footnote{i}</td><td>None</td></tr>" for i in range(51)) + "</table>")
    old = table.replace("Rule", "Old")
    df = _pages(spark, [
        (1, "https://a.example/p", dt.datetime(2020, 1, 1), 200, old),
        (2, "https://a.example/p", dt.datetime(2021, 1, 1), 200, table),
        (3, "https://a.example/p", dt.datetime(2022, 1, 1), 200, "<p>no table</p>"),
        (4, "https://a.example/private/p", dt.datetime(2023, 1, 1), 200, old),
    ])
    robots = spark.createDataFrame([("https://a.example", 200, "Disallow: /private")],
                                   "origin string, status int, body string")
    got = {r.state: (r.required_to_wear_helmet, r.footnotes) for r in laws.current_laws(df, robots).collect()}
    assert len(got) == 51
    assert got["alabama"] == ("rule 0", "0") and got["wyoming"] == ("rule 50", "50")


def test_snapshot_round_trip_keeps_footnotes_as_text(spark, tmp_path):
    rows = spark.createDataFrame([
        (1, dt.datetime(2024, 2, 8, 10, 0), 0, "Alabama", "All riders", "None", "1"),
        (1, dt.datetime(2024, 2, 8, 10, 0), 1, "Alaska", "Riders, passengers", "Mopeds", ""),
        (2, dt.datetime(2024, 2, 8, 9, 0), 0, "Alabama", "Older", "x", "2"),
    ], "page_id bigint, fetched_at timestamp, row_index int, state string, required_to_wear_helmet string, "
       "motorcycle_type_vehicles_not_covered string, footnotes string")
    back = laws.store_snapshots(spark, rows, str(tmp_path / "laws"))
    got = sorted((r.snapshot, r.state, r.required_to_wear_helmet, r.motorcycle_type_vehicles_not_covered, r.footnotes)
                 for r in back.collect())
    assert got == [("motorcycle_helmet_laws_20240208", "Alabama", "All riders", None, "1"),
                   ("motorcycle_helmet_laws_20240208", "Alaska", "Riders, passengers", "Mopeds", None)]
    headers = open(next((tmp_path / "laws" / "csv").glob("snapshot=*/*.csv"))).readline().strip()
    assert headers == "State,Required to wear helmet,Motorcycle-type vehicles not covered,Footnotes"


def test_change_history_marks_first_and_changed_rows(spark, sf):
    hist = laws.law_change_history(spark, sf)
    rows = laws.law_rows(*laws.law_inputs(spark, sf))
    firsts = rows.groupBy("state").agg(F.min(F.struct("fetched_at", "page_id")).alias("f"))
    assert hist.where(F.col("previous_page_id").isNull()).count() == firsts.count()


def test_snapshots_keep_quotes_commas_and_breaks(spark):
    """The law texts are made up to hold every character that CSV treats specially."""
    text = 'riders "under 18", and\nothers'
    df = spark.createDataFrame([("motorcycle_helmet_laws_20240101", "Ohio", text, 'a "b"', "1, 2")],
                               "snapshot string, state string, required_to_wear_helmet string, motorcycle_type_vehicles_not_covered string, footnotes string")
    folder = fresh_dir(spark, "test-snapshots")
    laws.write_csv_snapshots(df, folder)
    assert [tuple(r)[1:] for r in laws.read_csv_snapshots(spark, folder).collect()] == [("Ohio", text, 'a "b"', "1, 2")]


def test_pages_reach_the_parser_in_batches_of_few_bytes(spark):
    pages = spark.range(1200, numPartitions=1).select(F.col("id").alias("page_id"), F.lit(200).alias("status"), F.repeat(F.lit("x"), 9000).alias("html"))
    assert web.html_table_rows(pages).count() == 0
    size = F.pandas_udf(lambda html: pd.Series([len(html)] * len(html)), "int")
    assert pages.select(size("html").alias("n")).agg(F.max("n")).first()[0] < 600
