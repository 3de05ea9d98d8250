"""Downloads by URL on executors, with timeouts and bounded retries; failures become rows.

The transport is a plain function ``(url, timeout) -> (status, body)`` so a
test, a mirror or an object-store client can replace the default urllib
transport (which also reads ``file://`` URLs).
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

FETCH_SCHEMA = "url string, status int, content binary, error string, attempts int"
RETRY_STATUS = (429, 500, 502, 503, 504)
CHUNK = 1 << 20


def urllib_transport(url: str, timeout: float) -> tuple[int, bytes | None]:
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            parts = []
            while True:
                chunk = resp.read(CHUNK)
                if not chunk:
                    break
                parts.append(chunk)
            return int(getattr(resp, "status", None) or 200), b"".join(parts)
    except urllib.error.HTTPError as e:
        return int(e.code), None


def fetch_one(url: str, transport: Callable, timeout: float, retries: int, backoff: float,
              retry_status=RETRY_STATUS, sleep=time.sleep) -> tuple:
    """(url, status, content, error, attempts) after at most ``retries`` retries.

    Connection and read errors and the statuses in ``retry_status`` are
    retried with a sleep of ``backoff * 2 ** (n - 1)`` before the n-th retry;
    any other status is final. Only status 200 keeps its body.
    """
    error = None
    status = None
    for attempt in range(retries + 1):
        if attempt:
            sleep(backoff * 2 ** (attempt - 1))
        try:
            status, body = transport(url, timeout)
        except Exception as e:
            status, body, error = None, None, f"{type(e).__name__}: {e}"
            continue
        if status in retry_status:
            error = f"status {status}"
            continue
        if status == 200:
            return url, status, body, None, attempt + 1
        return url, status, None, f"status {status}", attempt + 1
    return url, status, None, error, retries + 1


def fetch_urls(urls: DataFrame, transport: Callable | None = None, timeout: float = 60.0, retries: int = 5,
               backoff: float = 1.5) -> DataFrame:
    """Fetch every ``url`` of the frame in executor tasks; one row per URL, failures included."""
    send = transport or urllib_transport

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = [fetch_one(u, send, timeout, retries, backoff) for u in b["url"]]
            yield pd.DataFrame(rows, columns=["url", "status", "content", "error", "attempts"])

    return urls.select("url").mapInPandas(run, FETCH_SCHEMA)
