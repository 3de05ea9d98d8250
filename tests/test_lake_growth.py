"""A lake that grows: whole archives, refreshes by table, changing columns, mixed types and broken downloads. All files are made up."""

import datetime as dt
import hashlib
import io
import zipfile

import pytest
from roadlake.session import fresh_dir
from roadlake.sources.downloads import download
from roadlake.sources.mixed_files import read_mixed

ARCHIVES = "url string, year int, scope string, status int, content binary"


def packed(members: dict[str, str]) -> bytearray:
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in members.items():
            z.writestr(name, text)
    return bytearray(data.getvalue())


@pytest.fixture(scope="module")
def archives(spark):
    first = {"Vehicle.CSV": "ST_CASE,VEH_NO,MAKE\n1,1,12\n1,2,\n,3,9\n", "drugs.csv": "ST_CASE,VEH_NO,PER_NO,DRUGRES\n1,1,1,100\n", "newkind.csv": "A\n1\n"}
    rows = [("u1", 2020, "National", 200, packed(first)), ("u2", 2021, "National", 404, None), ("u3", 2022, "National", 200, bytearray(b"no archive"))]
    return spark.createDataFrame(rows, ARCHIVES)


def test_numbers_and_text_in_one_table(spark):
    place = fresh_dir(spark, "test-mixed")
    spark.createDataFrame([(1, "x"), (None, "y")], "N long, T string").coalesce(1).write.parquet(f"{place}/a")
    spark.createDataFrame([(" 2.5 ",), ("abc",), ("9223372036854775807",), ("9223372036854775808",)], "n string").coalesce(1).write.parquet(f"{place}/b")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(place)
    got = read_mixed(files, ["N", "T"], ["N"])
    assert got.dtypes == [("N", "bigint"), ("T", "string")]
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(1, "x"), (None, "y"), (3, None), (None, None), (2 ** 63 - 1, None), (None, None)], key=str)


def test_a_broken_transfer_continues_where_it_stopped(tmp_path):
    content, asked = bytes(range(256)) * 20, []

    def send(url, offset):
        asked.append(offset)
        if url == "busy" or len(asked) == 2:
            return 503, ()
        if url == "gone":
            return 404, ()

        def pieces():
            for a in range(offset, len(content), 100):
                if len(asked) == 1 and a >= 1000:
                    raise ConnectionResetError
                yield content[a:a + 100]
        return 200, pieces()

    get = lambda url: download(url, str(tmp_path), send, piece=300, sleep=lambda s: None)
    url, outcome, path, size, digest, received = get("u")
    assert (outcome, size, received, asked) == ("stored", len(content), len(content), [0, 1000, 1000])
    assert open(path, "rb").read() == content and digest == hashlib.sha256(content).hexdigest()
    assert get("u")[5] == 0  # another run asks only for what is missing
    assert get("gone")[1] == "not_found" and get("busy")[1] == "failed" and len(asked) == 3 + 1 + 1 + 6
    assert len(list((tmp_path / "files").iterdir())) == 1
