"""Tests for writing, reading, compacting and auditing the archive."""

import math

from tests.builders import MIDNIGHT_MS, table, window, windows
from tests.compare import assert_same_rows, collect_rows
from tiltbook.analytics.filing import audit_archive_partitions
from tiltbook.jobs.compaction import compact_archive
from tiltbook.sources import archive, history

HOUR_MS = 3_600_000
VALID_LINE = "X,1000,2000,0.5,3,1"
# These malformed lines are synthetic test data.
MALFORMED_LINES = [
    "",
    " \t",
    "symbol,window_start,window_end,imbalance,weighted_bids,weighted_asks",
    ",1000,2000,0.5,3,1",
    "X,1000,2000,0,5,3,1",
    "X,1000,2000,NaN,3",
    "X,1500,2500,0.5,3,1",
    "X,1000,3000,0.5,3,1",
    "X,+1000, 2000,0.5,3,1e999",
    f"{VALID_LINE}\n",
]


def make_archive_lines_df(spark, partition_lines):
    rows = [
        (line_id, f"{partition}/imbalance-a-0.csv", text)
        for line_id, (partition, text) in enumerate(partition_lines)
    ]
    return table(spark, "archive_lines", rows)


def list_part_files(directory):
    return sorted(path.name for path in directory.rglob("part-*"))


def test_history_table_parses_lines_permissively(spark, tmp_path):
    partition_lines = [
        ("2026-06-02--05", text) for text in [VALID_LINE, VALID_LINE, *MALFORMED_LINES]
    ]
    partition_lines += [
        (partition, VALID_LINE)
        for partition in (
            "2026-05-31--23",
            "2026-06-31--00",
            "2026-06-02--24",
            "..",
            "",
        )
    ]
    archive.restore_hour_folders(
        make_archive_lines_df(spark, partition_lines), f"{tmp_path}/archive"
    )
    archive.register_history_table(spark, f"{tmp_path}/archive", "restored")
    expected = [
        ("X", 1000, 2000, 0.5, 3.0, 1.0),
        ("X", 1000, 2000, 0.5, 3.0, 1.0),
        ("symbol", None, None, None, None, None),
        (None, 1000, 2000, 0.5, 3.0, 1.0),
        ("X", 1000, 2000, 0.0, 5.0, 3.0),
        ("X", 1000, 2000, math.nan, 3.0, None),
        ("X", 1500, 2500, 0.5, 3.0, 1.0),
        ("X", 1000, 3000, 0.5, 3.0, 1.0),
        ("X", None, None, 0.5, 3.0, math.inf),
    ]
    assert_same_rows(
        spark.sql("SELECT * FROM restored"),
        [(*row, "2026-06-02--05") for row in expected],
    )
    assert [path.name for path in tmp_path.iterdir()] == ["archive"]


def test_hour_range_reads_only_matching_partitions(spark, tmp_path):
    path = f"{tmp_path}/archive"
    hours = [f"2026-06-02--0{hour}" for hour in (1, 2, 5, 6)]
    archive.restore_hour_folders(
        make_archive_lines_df(spark, [(hour, VALID_LINE) for hour in hours]), path
    )
    in_range_df = archive.read_hour_folders(spark, path, hours[1], hours[2])
    assert (
        sorted(name.split("/")[-2] for name in in_range_df.inputFiles()) == hours[1:3]
    )
    assert_same_rows(in_range_df, [(VALID_LINE, hour) for hour in hours[1:3]])
    assert collect_rows(archive.read_hour_folders(spark, path, "2026-07-01--00")) == []


def test_hour_filter_prunes_history_table_partitions(spark, tmp_path):
    partition_lines = [(f"2026-06-02--0{hour}", VALID_LINE) for hour in range(4)]
    archive.restore_hour_folders(
        make_archive_lines_df(spark, partition_lines), f"{tmp_path}/archive"
    )
    archive.register_history_table(spark, f"{tmp_path}/archive", "pruned")
    one_hour_df = spark.sql(
        "SELECT symbol FROM pruned WHERE dt_hour = '2026-06-02--01'"
    )
    assert len(one_hour_df.collect()) == 1
    scan = one_hour_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == 1


def test_compaction_accounts_for_every_line_and_is_idempotent(spark, tmp_path):
    texts = [
        "X,1000,2000,0.1,3,1",
        VALID_LINE,
        "Y,0,1000,-0.000000,1,1",
        "Y,0,1000,0.0,1.0,1",
        *MALFORMED_LINES,
    ]
    for _ in range(2):
        compact_archive(
            make_archive_lines_df(spark, [("2026-06-02--05", text) for text in texts]),
            str(tmp_path),
        )
    assert_same_rows(
        history.read_hourly_table(
            spark, f"{tmp_path}/history", "copies bigint", "conflicting boolean"
        ),
        [
            (*window("X", 1000, 0.5, 3), "1970-01-01--00", 2, True),
            (*window("Y", 0, 0), "1970-01-01--00", 2, False),
        ],
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "file_path", "line_text"
    )
    assert_same_rows(
        quarantined_df,
        [("2026-06-02--05/imbalance-a-0.csv", text) for text in MALFORMED_LINES],
    )


def test_csv_archive_round_trips_and_rerun_adds_no_duplicates(spark, tmp_path):
    rows = [
        window("A,B", MIDNIGHT_MS, 0.25),
        window("", MIDNIGHT_MS, math.nan, math.inf),
        window("É", MIDNIGHT_MS + HOUR_MS, -1),
    ]
    for batch in (rows, rows[:2]):
        archive.write_csv_archive(windows(spark, batch), str(tmp_path))
    assert_same_rows(
        archive.read_csv_archive(spark, str(tmp_path)).drop("dt_hour"), rows
    )


def test_parquet_archive_round_trips_any_symbol_and_overwrites_only_affected_partitions(
    spark, tmp_path
):
    symbols = [
        "X",
        "x",
        "0012",
        "1E5",
        "",
        " ",
        "a/b=c",
        "é",
        "L" * 400,
        "__HIVE_DEFAULT_PARTITION__",
    ]
    rows = [window(symbol, MIDNIGHT_MS, 0.5) for symbol in symbols]
    history.write_parquet_archive(windows(spark, rows), str(tmp_path))
    rows[0] = window("X", MIDNIGHT_MS + 1000, -0.5)
    history.write_parquet_archive(windows(spark, rows[:1]), str(tmp_path))
    assert_same_rows(
        history.read_parquet_archive(spark, str(tmp_path)).drop("dt_hour"), rows
    )
    assert_same_rows(
        history.read_parquet_archive(spark, str(tmp_path), "é").drop("dt_hour"),
        [rows[7]],
    )


def test_upsert_leaves_other_partitions_untouched(spark, tmp_path):
    existing_rows = [
        window("X", MIDNIGHT_MS, 0.1),
        window("Y", MIDNIGHT_MS, 0.2),
        window("X", MIDNIGHT_MS + HOUR_MS, 0.3),
    ]
    updates = [window("X", MIDNIGHT_MS, 0.9), window("Z", MIDNIGHT_MS, 0.8)]
    history.upsert_hourly_table(windows(spark, existing_rows), str(tmp_path))
    files_before = list_part_files(tmp_path / "dt_hour=2026-06-02--01")
    for expected_replaced in (["X"], ["X", "Z"]):
        history.upsert_hourly_table(windows(spark, updates), str(tmp_path))
        merged_df = history.read_hourly_table(spark, str(tmp_path), "origin string")
        assert_same_rows(
            merged_df.drop("dt_hour", "origin"), updates + existing_rows[1:]
        )
        assert (
            sorted(
                row.symbol for row in merged_df.filter("origin = 'replaced'").collect()
            )
            == expected_replaced
        )
    assert list_part_files(tmp_path / "dt_hour=2026-06-02--01") == files_before != []


def test_audit_counts_malformed_wrong_partition_and_superseded_lines(spark):
    correct_hour = "1970-01-01--00"
    later_hour = "2026-06-02--05"
    partition_lines = [
        (correct_hour, VALID_LINE),
        (correct_hour, "Y,0,1000,0,1,1"),
        (later_hour, VALID_LINE),
        *[("lost", text) for text in MALFORMED_LINES],
    ]
    assert_same_rows(
        audit_archive_partitions(make_archive_lines_df(spark, partition_lines)),
        [
            (correct_hour, 1, 2, 0, 0, 1),
            (later_hour, 1, 1, 0, 1, 0),
            ("lost", 1, len(MALFORMED_LINES), len(MALFORMED_LINES), 0, 0),
        ],
    )
