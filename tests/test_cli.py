import pytest

from tests.builders import HEADER, make_csv_line, write_lines
from tests.comparison import collect_column
from tripstrata import cli
from tripstrata.plans.catalog import all_queries
from tripstrata.sources.layers import read_layer


@pytest.fixture
def drop(tmp_path) -> str:
    write_lines(
        tmp_path / "drop" / "a.csv",
        HEADER,
        make_csv_line(),
        make_csv_line(total_amount="-5"),
    )
    return str(tmp_path / "drop")


def test_bronze_silver_and_gold_jobs_run_in_sequence(spark, drop, tmp_path, capsys):
    bronze_path, audit_path, clean_path, metrics_path = (
        str(tmp_path / name) for name in "bacm"
    )
    cli.main(["ingest_bronze", drop, bronze_path])
    cli.main(["refine_silver", bronze_path, audit_path, clean_path])
    cli.main(["publish_daily_metrics", clean_path, metrics_path])
    cli.main(["inspect_silver", audit_path, clean_path])
    assert collect_column(read_layer(spark, metrics_path), "trip_count") == [1]
    assert "negative_amount" in capsys.readouterr().out


def test_options_are_passed_to_job(spark, drop, tmp_path):
    layer_paths = [str(tmp_path / layer) for layer in ("bronze", "silver", "gold")]
    cli.main(["full_refresh", drop, *layer_paths, "--last-layer", "silver"])
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "bronze",
        "drop",
        "silver",
    ]


def test_awaits_streaming_job_termination(spark, drop, tmp_path):
    cli.main(
        ["stream_bronze", drop, str(tmp_path / "bronze"), str(tmp_path / "checkpoint")]
    )
    assert read_layer(spark, str(tmp_path / "bronze")).count() == 2


def test_writes_query_result_to_output_path(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "preview")
    cli.main(
        [
            "--output",
            output_path,
            "query",
            "invalid_trip_preview",
            odd_dir,
            "--rows",
            "4",
        ]
    )
    assert read_layer(spark, output_path).count() == 4


def test_help_lists_every_job_and_query(capsys):
    for argv in (["--help"], ["query", "--help"]):
        with pytest.raises(SystemExit):
            cli.main(argv)
    help_tokens = set(capsys.readouterr().out.split())
    assert help_tokens >= {job.__name__ for job in cli.JOBS} | set(all_queries())
