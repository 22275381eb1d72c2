from hitledger.cli import main
from hitledger.functions.clock import DAY
from hitledger.plans.catalog import QUERIES
from hitledger.sources.logfiles import write_log_files
from tests import tables
from tests.compare import to_rows
from tests.tables import make_log_line, make_message


def test_list_prints_all_query_names(capsys):
    main(["list"])
    assert [line.split()[1] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_query_prints_results(spark, data_dirs, capsys):
    main(["query", "top_hosts", data_dirs["awkward"], "--rows", "1"])
    assert "proxy.example.net" in capsys.readouterr().out


def test_analyse_load_and_expire_end_to_end(spark, tmp_path, capsys):
    log_dir, store_dir, output_dir = (
        str(tmp_path / name) for name in ("logs", "store", "output")
    )
    write_log_files(
        tables.lines(spark, [make_log_line(status=404), make_log_line(time=30 * DAY)]),
        log_dir,
    )
    main(["analyse", log_dir])
    assert "not_found_by_hour" in capsys.readouterr().out
    main(["load", log_dir, store_dir])
    main(["expire", store_dir, "2024-02-01", "--output", output_dir])
    assert (
        "log_date=2024-01-15"
        in capsys.readouterr().out.partition("until you purge it")[2]
    )
    retained_df = spark.read.parquet(output_dir).select("store", "status")
    assert sorted(to_rows(retained_df)) == [("archive", 404), ("detail", 200)]


def test_follow_prints_sessions_from_feed(spark, tmp_path, capsys):
    feed_dir = str(tmp_path / "feed")
    tables.make_df(
        spark, "log_feed", [make_message(1, 0, make_log_line())]
    ).write.parquet(feed_dir)
    main(
        [
            "follow",
            "sessions",
            feed_dir,
            str(tmp_path / "store"),
            "--max-disorder",
            "60",
        ]
    )
    assert "h.example" in capsys.readouterr().out
