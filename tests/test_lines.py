import gzip

import pytest

from shelfwise.session import temporary_settings
from shelfwise.sources.lines import read_lines
from tests.small_dump import SMALL_DUMP
from tests.support import to_line_rows, rows


def test_line_numbers_do_not_depend_on_splits_or_compression(spark, tmp_path):
    crlf = SMALL_DUMP.replace("\n", "\r\n")
    (tmp_path / "crawl-1.txt").write_bytes(SMALL_DUMP.encode())
    (tmp_path / "crawl-2.txt.gz").write_bytes(gzip.compress(crlf.encode()))
    (tmp_path / "crawl-3.txt").write_bytes(b"no final\rline feed")
    with temporary_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "97",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        assert rows(read_lines(spark, str(tmp_path))) == to_line_rows(
            SMALL_DUMP, crlf, "no final\rline feed"
        )


@pytest.mark.parametrize(
    ("names", "numbers"),
    [
        (["2025/crawl-0007.txt", "crawl-10-final.v2.txt"], [7, 10]),
        (["2025-01-31.txt", "2025-02-01.txt"], [1, 2]),
        (["meta.txt"], [1]),
        (["2025-upload-2.csv", "2025-upload-10.csv", "README.txt"], [1, 2, 3]),
        (["file_no=-4/part-1.txt", "with space 9.txt"], [-4, 9]),
        (["no number.txt"], [1]),
    ],
)
def test_file_numbers_are_parsed_from_path_or_assigned_in_name_order(
    spark, tmp_path, names, numbers
):
    for name in names:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(name)
    assert rows(read_lines(spark, str(tmp_path))) == [
        (file_no, 1, name) for file_no, name in zip(numbers, names)
    ]


@pytest.mark.parametrize("stray", ["README.txt", "notes-2.txt"])
def test_raises_when_unrelated_file_makes_order_ambiguous(spark, tmp_path, stray):
    for name in ("upload-2.csv", "upload-10.csv", stray):
        (tmp_path / name).write_text(name)
    with pytest.raises(ValueError, match=f"order is unclear.*{stray}"):
        read_lines(spark, str(tmp_path))
    assert rows(read_lines(spark, str(tmp_path / "*.csv"))) == [
        (2, 1, "upload-2.csv"),
        (10, 1, "upload-10.csv"),
    ]


def test_part_files_in_a_partition_are_read_as_one_file(spark, tmp_path):
    (tmp_path / "file_no=1").mkdir()
    lines = SMALL_DUMP.splitlines(keepends=True)
    for part, start in enumerate(range(0, len(lines), 5)):
        (tmp_path / "file_no=1" / f"piece-{part}.gz").write_bytes(
            gzip.compress("".join(lines[start:][:5]).encode())
        )
    assert rows(read_lines(spark, str(tmp_path))) == to_line_rows(SMALL_DUMP)


def test_invalid_utf8_is_replaced(spark, tmp_path):
    # Corrupted on purpose: a Latin-1 byte in a UTF-8 file.
    (tmp_path / "crawl.txt").write_bytes(b"title: Caf\xe9 Atlas\n")
    assert rows(read_lines(spark, str(tmp_path / "*.txt"))) == [
        (1, 1, "title: Caf\N{REPLACEMENT CHARACTER} Atlas")
    ]


def test_parquet_directory_is_rejected(spark, folders):
    with pytest.raises(ValueError, match="Parquet"):
        read_lines(spark, folders["odd"])
