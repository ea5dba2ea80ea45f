"""Test reading and restoring CSV files. The malformed files are synthetic."""

from datetime import datetime

import pytest

from tests.builders import write_lines
from tests.comparison import assert_same_rows, collect_column, rows
from tripstrata.schema import LINE_SCHEMA
from tripstrata.session import session_settings, create_local_df
from tripstrata.sources.csv_files import (
    read_csv_dir,
    read_csv_permissive,
    read_csv_strict,
    with_source_file,
)
from tripstrata.sources.lines import archived_name, read_lines, restore_files


def test_permissive_read_pads_truncates_and_unquotes(spark, tmp_path):
    lines = [
        "",
        "a,b",
        '"x""y","1,2"',
        "short",
        "1,2,3",
        "   ",
        '"", z ',
        'open,"quote, on',
        "a,b",
    ]
    df = read_csv_permissive(spark, write_lines(tmp_path / "t.csv", *lines))
    assert df.dtypes == [("a", "string"), ("b", "string")]
    assert rows(df) == [
        ('x"y', "1,2"),
        ("short", None),
        ("1", "2"),
        (None, " z "),
        ("open", "quote, on"),
        ("a", "b"),
    ]


def test_adds_source_file_to_each_row(spark, tmp_path):
    paths = {name: write_lines(tmp_path / f"{name}.csv", "a", name) for name in "xy"}
    df = with_source_file(read_csv_permissive(spark, str(tmp_path)))
    assert_same_rows(df, [(name, f"file://{path}") for name, path in paths.items()])


def test_strict_read_infers_schema_from_all_files(spark, tmp_path):
    first_path = write_lines(tmp_path / "1.csv", "n,x,t", "1,2,2024-03-01 10:00:00")
    second_path = write_lines(tmp_path / "2.csv", "n,x,t", "3,.5,")
    df = read_csv_strict(spark, [first_path, second_path])
    assert df.dtypes == [("n", "int"), ("x", "double"), ("t", "timestamp")]
    assert_same_rows(df, [(1, 2.0, datetime(2024, 3, 1, 10)), (3, 0.5, None)])


@pytest.mark.parametrize("header", ["N,X", '"n","x"'])
def test_header_case_and_quoting_do_not_affect_schema_inference(
    spark, tmp_path, header
):
    write_lines(tmp_path / "1.csv", "n,x", "1,2")
    write_lines(tmp_path / "2.csv", header, "3,4.5")
    assert_same_rows(read_csv_dir(spark, str(tmp_path)), [(1, 2.0), (3, 4.5)])


def test_header_only_files_give_no_rows(spark, tmp_path):
    write_lines(tmp_path / "1.csv", "n,x")
    df = read_csv_dir(spark, str(tmp_path))
    assert (df.columns, rows(df)) == (["n", "x"], [])


@pytest.mark.parametrize("record", ["1", "1,2,3"])
def test_strict_read_fails_on_wrong_field_count(spark, tmp_path, record):
    df = read_csv_strict(spark, write_lines(tmp_path / "t.csv", "a,b", "1,2", record))
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        df.collect()


def test_strict_read_fails_on_reordered_columns(spark, tmp_path):
    write_lines(tmp_path / "1.csv", "a,b", "1,2")
    write_lines(tmp_path / "2.csv", "b,a", "2,1")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv_dir(spark, str(tmp_path)).collect()


def test_strict_read_supports_backslash_escapes(spark, tmp_path):
    path = write_lines(tmp_path / "t.csv", "a,b", r'1,"x\"y"')
    assert rows(read_csv_strict(spark, path, escape="\\")) == [(1, 'x"y')]


def test_directory_read_loads_only_top_level_csv_files(spark, tmp_path):
    for name in [
        "a.csv",
        "b [1].csv",
        "c.CSV",
        "d.csv.tmp",
        "day=1/e.csv",
        "old.csv/f.csv",
    ]:
        write_lines(tmp_path / name, "n,name", f"1,{name}")
    assert sorted(collect_column(read_csv_dir(spark, str(tmp_path)), "name")) == [
        "a.csv",
        "b [1].csv",
    ]


@pytest.mark.parametrize("folder", [".", "missing"])
def test_directory_read_fails_without_csv_files(spark, tmp_path, folder):
    write_lines(tmp_path / "notes.txt", "a")
    with pytest.raises(FileNotFoundError, match="no \\*.csv file"):
        read_csv_dir(spark, str(tmp_path / folder), schema="a int")


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    files = {
        "a b+c%.csv": [f"line {n}" if n % 7 else "" for n in range(500)],
        "sub/d.txt": ["x"],
    }
    for name, lines in files.items():
        write_lines(tmp_path / name, *lines)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        archive_df = read_lines(spark, str(tmp_path))
    expected = [
        (name, n, text)
        for name, lines in files.items()
        for n, text in enumerate(lines, 1)
    ]
    assert_same_rows(archive_df, expected)


def test_restores_file_contents_from_archive(spark, tmp_path):
    lines = [
        ("a.csv", 3, "é,2"),
        ("a.csv", 1, "h,i"),
        ("a.csv", 2, ""),
        ("sub/b.txt", 1, "note"),
    ]
    restore_files(create_local_df(spark, lines, LINE_SCHEMA), str(tmp_path))
    content_by_partition = {
        path.parts[-3]: path.read_text("utf-8") for path in tmp_path.rglob("part-*")
    }
    assert content_by_partition == {
        "file=a.csv": "h,i\n\né,2\n",
        "file=sub~2Fb.txt": "note\n",
    }
    assert rows(read_csv_dir(spark, str(tmp_path))) == [("é", 2)]


def test_restored_part_files_are_read_as_one_source_file(spark, tmp_path):
    name = "../_odd name.csv"
    output_dir = tmp_path / "restored"
    lines = ["", " ", "", "", "n", *map(str, range(20)), "n"]
    archive_df = create_local_df(
        spark, [(name, n, line) for n, line in enumerate(lines, 1)], LINE_SCHEMA
    )
    restore_files(archive_df, str(output_dir), lines_per_piece=3)

    assert [path.name for path in tmp_path.iterdir()] == ["restored"]
    assert len(list(output_dir.rglob("part-*"))) == 9
    restored_df = with_source_file(
        read_csv_permissive(spark, str(output_dir), "n string")
    )
    actual_df = restored_df.select("n", archived_name("_source_file"))
    assert set(collect_column(restored_df, "_source_file")) == {
        f"file://{output_dir}/file=..~2F_odd~20name.csv"
    }
    assert_same_rows(actual_df, [(line, name) for line in lines[5:]])


def test_permissive_read_handles_wide_records_and_parses_lone_quote_as_null(
    spark, tmp_path
):
    commas = "," * 21_000
    lines = [
        "a,b",
        f"1,2{commas}",
        f'"3",4{commas}',
        f'5,"{commas}",x',
        '6,"',
        '7,""""',
        '"',
    ]
    expected = [
        ("1", "2"),
        ("3", "4"),
        ("5", commas),
        ("6", None),
        ("7", '"'),
        (None, None),
    ]
    assert (
        rows(read_csv_permissive(spark, write_lines(tmp_path / "t.csv", *lines)))
        == expected
    )


def test_directory_read_raises_error_listing_hidden_files(spark, tmp_path):
    for name in ("a.csv", "_b.csv", ".c.csv"):
        write_lines(tmp_path / name, "n", "1")
    with pytest.raises(ValueError, match=r"\.c\.csv, _b\.csv"):
        read_csv_dir(spark, str(tmp_path))
