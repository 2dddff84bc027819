"""Tests for CSV ingestion into Bronze. All files, including malformed lines, are synthetic."""

import os
from datetime import datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from riskloom.operators import joins
from riskloom.plans.lakehouse.bronze import build_load_report, read_feed, write_bronze
from riskloom.plans.lakehouse.inference import ingest_inferred, write_typed_bronze
from riskloom.schemas import DELIVERED_LINES
from riskloom.session import create_small_df
from riskloom.sources import deliveries
from riskloom.sources.archive import restore_files
from riskloom.sources.deliveries import LandingZone, extract_file_records
from riskloom.sources.feeds import ANON, CARD, WALLET
from riskloom.sources.lakehouse import Lakehouse
from riskloom.sql import load_statement
from riskloom.streaming.ingest import BronzeStream
from tests.support import assert_same_rows, collect_sorted_rows, settings, query_duckdb

FILES = {
    "monday/fraudTrain.csv": 'trans_num,amt,long,channel\r\na,1.5,2,web\r\nb,"12,50",,"""b"""\r\n',
    "tuesday/fraudTrain.csv": 'AMT,amt,trans_num,two words\nx,3,c,y\ncut,4\n"open,5,d,\n',
    "monday/creditcard.csv": "Time,Amount,Class\n",
    "PS_2017_long.csv": "isFraud,step,amount\n"
    + "".join(f"1,{n},2\n" for n in range(3000)),
    "monday/notes.csv": "amount\n9\n",
}


def write_files(directory, files):
    for name, text in files.items():
        path = directory / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    """Load Bronze twice, with input splits small enough for several tasks to read the long file."""
    landing_dir = tmp_path_factory.mktemp("landing")
    lakehouse = Lakehouse(spark, str(tmp_path_factory.mktemp("lake")))
    write_files(landing_dir, FILES)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8192"}):
        for _ in range(2):
            write_bronze(lakehouse, LandingZone(spark, str(landing_dir)))
    return lakehouse


def test_each_matching_file_is_loaded_once(lake):
    assert_same_rows(
        build_load_report(lake),
        [
            ("monday/fraudTrain.csv", CARD.source_tag, 2, 0, 1.5, 0),
            ("tuesday/fraudTrain.csv", CARD.source_tag, 1, 2, 3.0, 0),
            ("monday/creditcard.csv", ANON.source_tag, 0, 0, 0.0, 0),
            ("PS_2017_long.csv", WALLET.source_tag, 3000, 0, 6000.0, 3000),
        ],
    )


def test_fields_are_mapped_by_header_without_data_loss(lake):
    bronze_df = lake.bronze[CARD].read()
    fields_df = bronze_df.select(
        "trans_num", "amt", "channel", "two words", "other_fields"
    )

    assert sorted(map(tuple, fields_df.collect())) == [
        ("a", "1.5", "web", None, {}),
        ("b", "12,50", '"b"', None, {}),
        ("c", "3", None, "y", {"AMT": "x"}),
    ]


def test_all_source_headers_become_columns(spark, tmp_path):
    extra_columns = [f"extra-{i}" for i in range(205)] + ["a.b", "`c`"]
    header = ",".join(extra_columns)
    write_files(
        tmp_path,
        {
            "fraudTrain.csv": f"{header}\n{header.upper()}",
            "PS_2017.csv": "channel\nweb",
        },
    )
    lakehouse = Lakehouse(spark)

    write_bronze(lakehouse, LandingZone(spark, str(tmp_path)))

    card_row = lakehouse.bronze[CARD].read().first().asDict()
    assert {name: card_row[name] for name in extra_columns} == {
        name: name.upper() for name in extra_columns
    }
    assert lakehouse.bronze[WALLET].read().first().channel == "web"


def test_large_file_avoids_partition_skew_without_broadcast(
    spark, spread_out, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(deliveries, "LANE_BYTES", 100)
    write_files(tmp_path, {"PS_2017_long.csv": FILES["PS_2017_long.csv"]})
    landing = LandingZone(spark, str(tmp_path))

    records_df = extract_file_records(landing.lines(), landing.headers())

    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            records_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 3000
    assert len(partition_sizes) >= 7 and max(partition_sizes) < 1200


def test_schema_inference_uses_all_source_values(spark, tmp_path):
    files = {
        "a/fraudTrain.csv": "\ufeffn,N,x,when,odd\n1,a,2,2019-03-10 02:30:00,3\nbroken\n",
        "b/fraudTrain.csv": 'x,odd,n\nNaN,"1,5",\n',
        "creditcard.csv": "n\n",
    }
    write_files(tmp_path, files)

    column_stats_df = write_typed_bronze(
        Lakehouse(spark), LandingZone(spark, str(tmp_path))
    )

    timestamp = datetime(2019, 3, 10, 2, 30)
    card_tag = CARD.source_tag
    assert_same_rows(
        column_stats_df,
        [
            (card_tag, "n", "bigint", 2, 1, 1.0, 1.0, None, None, None),
            (card_tag, "N", "string", 2, 1, None, None, None, None, 1),
            (card_tag, "x", "double", 2, 0, 2.0, 2.0, None, None, None),
            (
                card_tag,
                "when",
                "timestamp",
                2,
                1,
                None,
                None,
                timestamp,
                timestamp,
                None,
            ),
            (card_tag, "odd", "string", 2, 0, None, None, None, None, 3),
            (ANON.source_tag, "n", "string", 0, 0, None, None, None, None, None),
        ],
    )


def test_typed_bronze_matches_schema_inferred_from_archive(spark, odd_data):
    column_stats_df = ingest_inferred(spark, odd_data)

    non_null_count_expr = "n_integer + n_decimal + n_timestamp + n_text"
    expected_sql = f"FROM ({load_statement('infer_csv_schemas')}) SELECT #1, #2, inferred_type, {non_null_count_expr}"
    actual_df = column_stats_df.selectExpr(
        "source_tag", "column_name", "data_type", "n_rows - n_null"
    )
    assert_same_rows(actual_df, query_duckdb(odd_data, expected_sql))


def test_unparseable_values_become_null(lake):
    feed_df = read_feed(lake, CARD)

    assert feed_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in CARD.schema
    ]
    assert collect_sorted_rows(feed_df.select("trans_num", "amt", "lon")) == [
        ("a", 1.5, 2.0),
        ("b", None, None),
        ("c", 3.0, None),
    ]


def test_quarantine_preserves_file_path_and_raw_line(lake):
    assert_same_rows(
        lake.quarantine.read().drop("source_tag"),
        [
            ("tuesday/fraudTrain.csv", "field_count", "cut,4"),
            ("tuesday/fraudTrain.csv", "bad_quoting", '"open,5,d,'),
        ],
    )


def test_feed_filter_prunes_files_of_other_feeds(spark, tmp_path):
    write_files(tmp_path, {"creditcard.csv": "Time\n1\n", "fraudTrain.csv": "amt\n2\n"})
    lines_df = LandingZone(spark, str(tmp_path)).lines()
    (tmp_path / "fraudTrain.csv").unlink()

    anon_lines_df = lines_df.filter(ANON.delivers(lines_df.file_name))

    assert collect_sorted_rows(anon_lines_df.select("line_text")) == [("1",), ("Time",)]


def test_archive_restore_handles_arbitrary_file_names(spark, tmp_path):
    paths = [
        "../up/fraudTrain.csv",
        "_hidden/.dot/creditcard.csv",
        "a b+c%20:=é/PS_2017*.csv",
    ]
    lines = [(path, n, f"line {n}") for path in paths for n in range(1, 9)]
    archive_df = create_small_df(spark, lines, DELIVERED_LINES)

    landing = restore_files(
        archive_df, str(tmp_path / "restored"), "first", lines_per_piece=3
    )

    records_df = extract_file_records(landing.lines(), landing.headers(landing.lines()))
    expected = [(path, text) for path, line_number, text in lines if line_number > 1]
    assert_same_rows(records_df.select("file_path", "line_text"), expected)
    assert os.listdir(tmp_path) == ["restored"]


def test_restarted_stream_loads_only_unprocessed_files_regardless_of_age(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    old_file = "last_year/PS_2017_old.csv"
    landing = LandingZone(spark, str(landing_dir))

    def run_stream():
        stream = BronzeStream(Lakehouse(spark, str(tmp_path / "lake")), landing)
        return stream.catch_up(landing.line_stream())

    write_files(landing_dir, {"PS_2017_new.csv": "step,amount\n1,5\n"})
    run_stream()
    write_files(landing_dir, {old_file: "amount,isFraud\n7,1\nbroken\n"})
    os.utime(landing_dir / old_file, (0, 1e9))

    assert collect_sorted_rows(run_stream()) == [(WALLET.source_tag, 2, 2, 1, 12.0, 1)]
