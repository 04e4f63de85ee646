"""Tests for CSV reads and exports. All data is synthetic, and much is deliberately malformed."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.sources import files
from tallyhouse.sources.csv_export import export_csv, read_export
from tests.helpers import assert_rows_equal, to_decimals, settings, make_df, write_file

SPECIAL_CHARS = [
    "a",
    " ",
    '"',
    '""',
    ",",
    "\n",
    "\r\n",
    "\\",
    "\t",
    "#",
    "é",
    "🍷",
    "\N{LINE SEPARATOR}",
]


@pytest.fixture(params=["small", "split"])
def any_size(request):
    """Run the test with a single input split, then with many splits to simulate a large file."""
    if request.param == "small":
        yield
    else:
        yield request.getfixturevalue("split_files")


@pytest.fixture
def split_files(spark, many_partitions):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        yield


def generate_random_strings(seed, count, alphabet=SPECIAL_CHARS):
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(count)]


def to_csv_string(rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("a", "b", "c"), *rows])
    return buffer.getvalue()


def test_export_round_trips_with_spark_and_python_csv_readers(spark, tmp_path):
    alphabet = [*SPECIAL_CHARS, "\r", "\0", "\N{BYTE ORDER MARK}"]
    texts = [*generate_random_strings(5, 2000, alphabet), "long " * 9000, None]
    rows = [(row_id, text, *to_decimals("-0.01")) for row_id, text in enumerate(texts)]
    df = make_df(spark, "id long, text string, amount decimal(18,2)", rows)
    target = tmp_path / "export"
    export_csv(df.withColumn("id", -F.col("id")), str(target), rows_per_file=50)
    assert export_csv(df, str(target), rows_per_file=100) == f"file:{target}"

    expected = [(row_id, text or "", amount) for row_id, text, amount in rows]
    assert_rows_equal(read_export(spark, str(target), df.schema), expected)
    csv_rows = []
    for part_file in target.rglob("*.csv"):
        header, *records = csv.reader(
            io.StringIO(part_file.read_bytes().decode(), newline="")
        )
        assert header == df.columns
        csv_rows += records
    assert_rows_equal(csv_rows, [tuple(map(str, row)) for row in expected])


def test_failed_export_preserves_previous_export(spark, tmp_path):
    target = str(tmp_path / "export")
    df = spark.range(3)
    with pytest.raises(FileNotFoundError):
        read_export(spark, target, df.schema)
    export_csv(df, target)
    with pytest.raises(Exception, match="stopped midway"):
        export_csv(
            df.select(F.raise_error("stopped midway").cast("long").alias("id")), target
        )
    assert_rows_equal(read_export(spark, target, df.schema), df)
    export_csv(df.limit(0), target)
    assert read_export(spark, target, df.schema).collect() == []


def test_read_export_raises_after_interrupted_overwrite(spark, tmp_path, monkeypatch):
    target, df = str(tmp_path), spark.range(3)
    export_csv(df, target)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "publish", lambda *_: 1 / 0)
        export_csv(df, target)
    with pytest.raises(FileNotFoundError):
        read_export(spark, target, df.schema)
    export_csv(df, target)
    assert spark.read.csv(target, header=True).count() == 3


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    input_file = write_file(tmp_path / "data" / "sales.csv", "a\n1\n")
    write_file(tmp_path / "other" / "part-00000.csv", "a\n1\n")
    for target in (
        input_file,
        str(tmp_path / "data"),
        str(tmp_path / "other"),
        str(tmp_path),
    ):
        with pytest.raises(FileExistsError):
            export_csv(spark.range(1), target)
    with pytest.raises(ValueError, match="inside the input folder"):
        export_csv(
            spark.range(1), str(tmp_path / "data" / "out"), [str(tmp_path / "data")]
        )
    assert [path.name for path in (tmp_path / "data").iterdir()] == ["sales.csv"]
