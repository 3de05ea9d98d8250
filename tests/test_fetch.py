"""Downloads: bounded retries, final statuses and failures as rows, with a fake transport (no server)."""

from roadlake.sources.fetch import fetch_one, fetch_urls


class Flaky:
    """Made-up transport for the test: answers from a script of (status, body) or exceptions."""

    def __init__(self, script):
        self.script = list(script)
        self.calls = 0

    def __call__(self, url, timeout):
        self.calls += 1
        step = self.script.pop(0)
        if isinstance(step, Exception):
            raise step
        return step


def test_retries_then_success():
    sleeps = []
    t = Flaky([ConnectionError("reset"), (503, None), (200, b"zip")])
    assert fetch_one("u", t, 1.0, 5, 1.5, sleep=sleeps.append) == ("u", 200, b"zip", None, 3)
    assert sleeps == [1.5, 3.0]


def test_not_found_is_final_and_retries_are_bounded():
    t = Flaky([(404, None)])
    assert fetch_one("u", t, 1.0, 5, 1.5, sleep=lambda s: None)[1:] == (404, None, "status 404", 1)
    t = Flaky([(500, None)] * 3)
    out = fetch_one("u", t, 1.0, 2, 0.1, sleep=lambda s: None)
    assert out[1] == 500 and out[2] is None and out[4] == 3 and t.calls == 3


def test_file_urls_through_spark(spark, tmp_path):
    (tmp_path / "a.zip").write_bytes(b"PK\x05\x06" + b"\x00" * 18)
    urls = spark.createDataFrame([(f"file://{tmp_path}/a.zip",), (f"file://{tmp_path}/missing.zip",)], "url string")
    rows = {r.url.rsplit("/", 1)[-1]: r for r in fetch_urls(urls, timeout=2.0, retries=1, backoff=0.0).collect()}
    assert rows["a.zip"].status == 200 and rows["a.zip"].content.startswith(b"PK")
    assert rows["missing.zip"].content is None and rows["missing.zip"].error and rows["missing.zip"].attempts == 2
