"""Downloads that go to storage in pieces and continue where a transfer broke.

Each URL has a folder of pieces. A piece is stored as it arrives, so after a broken transfer, or in another run, only the
rest is asked for. When all has arrived the pieces are joined under the final name, which never holds part of a file.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from roadlake.sources.archives import file_system
from roadlake.sources.fetch import RETRY_STATUS

PIECE = 8 << 20
REPORT = "url string, outcome string, path string, size bigint, sha256 string, received bigint"
#: Answers a URL from an offset: the status and, for 200, the bytes from there on in pieces of any size.
Transport = Callable[[str, int], tuple[int, Iterable[bytes]]]


def url_transport(url: str, offset: int, timeout: float = 60.0) -> tuple[int, Iterable[bytes]]:
    """The default transport: a range request by urllib. A server that ignores ranges has its first ``offset`` bytes skipped."""
    import urllib.error
    import urllib.request

    request = urllib.request.Request(url, headers={"Range": f"bytes={offset}-"} if offset else {})
    try:
        answer = urllib.request.urlopen(request, timeout=timeout)
    except urllib.error.HTTPError as e:
        return (200, ()) if e.code == 416 else (e.code, ())  # nothing lies behind the offset
    skipped = offset if offset and getattr(answer, "status", 200) != 206 else 0

    def pieces() -> Iterator[bytes]:
        left = skipped
        with answer:
            while data := answer.read(1 << 20):
                yield data[left:]
                left = max(0, left - len(data))

    return 200, pieces()


def _store(fs, folder: str, at: int, waiting: bytearray) -> int:
    """Store the waiting bytes as the piece that begins at ``at``; returns where the next one begins."""
    if waiting:
        part = f"{folder}/_{uuid.uuid4().hex}"
        with fs.open_output_stream(part) as out:
            out.write(bytes(waiting))
        fs.move(part, f"{folder}/{at:020}")
    return at + len(waiting)


def download(url: str, root: str, send: Transport, retries: int = 5, backoff: float = 1.5, piece: int = PIECE, sleep=time.sleep) -> tuple:
    """One row of ``REPORT`` for ``url``: 'stored', 'not_found' (404) or 'failed'. Statuses that may pass and broken transfers are tried again."""
    from pyarrow.fs import FileSelector

    fs, base = file_system(root)
    name = hashlib.sha256(url.encode()).hexdigest()[:24]
    folder, final = f"{base}/pieces/{name}", f"{base}/files/{name}"
    fs.create_dir(folder, recursive=True)
    fs.create_dir(f"{base}/files", recursive=True)
    kept = [f for f in fs.get_file_info(FileSelector(folder)) if f.base_name.isdigit()]
    at, received, failures = max((int(f.base_name) + f.size for f in kept), default=0), 0, 0
    while True:
        waiting = bytearray()
        try:
            status, content = send(url, at)
            if status == 200:
                for data in content:
                    waiting += data
                    received += len(data)
                    if len(waiting) >= piece:
                        at, waiting = _store(fs, folder, at, waiting), bytearray()
                at = _store(fs, folder, at, waiting)
                break
            if status not in RETRY_STATUS:
                return url, "not_found" if status == 404 else "failed", None, None, None, None
        except OSError:  # broken connections and timeouts are among these
            at = _store(fs, folder, at, waiting)
        failures += 1
        if failures > retries:
            return url, "failed", None, None, None, None
        sleep(backoff * 2 ** (failures - 1))
    digest, part = hashlib.sha256(), f"{base}/files/_{uuid.uuid4().hex}"
    with fs.open_output_stream(part) as out:
        for f in sorted(f.path for f in fs.get_file_info(FileSelector(folder)) if f.base_name.isdigit()):
            with fs.open_input_file(f) as data:
                while some := data.read(1 << 20):
                    digest.update(some)
                    out.write(some)
    fs.move(part, final)
    return url, "stored", f"{root}/files/{name}", at, digest.hexdigest(), received


def download_files(urls: DataFrame, root: str, send: Transport | None = None, retries: int = 5, backoff: float = 1.5) -> DataFrame:
    """Download every ``url`` into storage under ``root``, a URL a task; one row of ``REPORT`` each.

    ``received`` counts the bytes of this run; a file that an earlier run began needs only the rest. Failures become rows.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for url in b["url"]:
                row = download(url, root, send or url_transport, retries, backoff)
                yield pd.DataFrame([row], columns=[c.split()[0] for c in REPORT.split(", ")]).astype({"size": "Int64", "received": "Int64"})

    return urls.select("url").repartition(max(1, urls.count())).mapInPandas(run, REPORT)
