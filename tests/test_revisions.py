"""Test upserts into stored tables and reports: out-of-order updates, idempotency and crash recovery."""

import pyarrow.parquet as pq
import pytest

from blackspot import workspace
from blackspot.plans import upsert
from blackspot.plans.running_reports import (
    CountyRisk,
    HourlyRisk,
    refresh_county_report,
    start_county_report,
)
from blackspot.schema import UPDATE_SCHEMA
from blackspot.sources.keyed import KeyedTable
from blackspot.sources.layers import read_layer
from blackspot.sources.manifests import commit_manifest
from tests.building import (
    NOON,
    UNEXPECTED_LABELS,
    make_accident,
    make_dataframe,
    update,
    write_rows,
)
from tests.comparing import assert_same_rows, read_csv_rows

EXISTING_ROWS = [
    make_accident(1),
    make_accident(1),
    make_accident(2),
    make_accident(3, state="EB"),
    make_accident(4, state="a b/c"),
    make_accident(5, state=None),
]
UPDATES = [
    update(10, 1, severity=3),
    update(12, 1, severity=None),
    update(12, 1, severity=None),
    update(-5, 4, state="SC"),
    update(13, 5, state="07"),
    update(14, 6, start_lng=-97.5, severity=4),
]
EXPECTED_MERGED_ROWS = [
    ("A-1", "SC", None, 12),
    ("A-2", "SC", 2, None),
    ("A-3", "EB", 2, None),
    ("A-4", "SC", 2, -5),
    ("A-5", "07", 2, 13),
    ("A-6", "SC", 4, 14),
]


@pytest.fixture
def layer(spark, tmp_path):
    upsert.store_accidents(
        spark,
        write_rows(tmp_path / "typed.parquet", EXISTING_ROWS, "accidents"),
        str(tmp_path / "layer"),
    )
    return tmp_path / "layer"


def merge(spark, layer, updates: list) -> list:
    path = write_rows(layer.parent / "updates.parquet", updates, "accident_updates")
    return (
        upsert.merge_updates(spark, path, str(layer))
        .table.select("id", "state", "severity", "update_id")
        .collect()
    )


def test_merge_moves_rows_between_partitions_and_skips_unaffected_ones(spark, layer):
    unaffected_files = list((layer / "state=EB").iterdir())
    assert_same_rows(merge(spark, layer, UPDATES), EXPECTED_MERGED_ROWS)
    assert list((layer / "state=EB").iterdir()) == unaffected_files

    files = set(layer.rglob("*.parquet"))
    assert_same_rows(merge(spark, layer, UPDATES), EXPECTED_MERGED_ROWS)
    assert set(layer.rglob("*.parquet")) == files


def test_merge_ignores_late_arriving_older_version(spark, layer):
    merge(spark, layer, UPDATES[2:])
    assert_same_rows(merge(spark, layer, UPDATES[:2]), EXPECTED_MERGED_ROWS)


@pytest.mark.parametrize("n_merged_before", [0, 2])
def test_merge_interrupted_before_commit_leaves_table_unchanged(
    spark, layer, monkeypatch, n_merged_before
):
    def interrupt_before_commit(spark, path, version, manifest):
        if version > bool(n_merged_before):
            raise KeyboardInterrupt
        commit_manifest(spark, path, version, manifest)

    if n_merged_before:
        merge(spark, layer, UPDATES[:n_merged_before])
    rows_before = read_layer(spark, str(layer)).collect()
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(upsert, "commit_manifest", interrupt_before_commit)
        merge(spark, layer, UPDATES)
    assert_same_rows(read_layer(spark, str(layer)), rows_before)
    assert_same_rows(merge(spark, layer, UPDATES), EXPECTED_MERGED_ROWS)


def test_single_row_update_rewrites_one_file_once(spark, settings, tmp_path):
    settings({"spark.sql.files.maxRecordsPerFile": 10})
    layer = tmp_path / "my layer"
    rows = [make_accident(n) for n in range(60)]
    upsert.store_accidents(
        spark, write_rows(tmp_path / "typed.parquet", rows, "accidents"), str(layer)
    )
    original_files = {path: path.read_bytes() for path in layer.rglob("part-*")}
    merged = merge(spark, layer, [update(1, 33, severity=4)])
    assert_same_rows(
        merged,
        [(f"A-{n}", "SC", *((4, 1) if n == 33 else (2, None))) for n in range(60)],
    )
    assert len(original_files) == 6 and all(
        path.read_bytes() == content for path, content in original_files.items()
    )
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in layer.rglob("part-*")
            if path not in original_files
        )
        == 10
    )
    (obsolete_file,) = upsert.retired_files(spark, str(layer)).figures["retired"]
    assert "A-33" in pq.ParquetFile(layer / obsolete_file).read()["id"].to_pylist()


def test_merge_preserves_unexpected_state_labels(spark, layer):
    merge(
        spark,
        layer,
        [
            update(n, f"new {n}", state=label)
            for n, label in enumerate(UNEXPECTED_LABELS)
        ],
    )
    merged = merge(spark, layer, UPDATES)
    assert_same_rows(
        merged,
        EXPECTED_MERGED_ROWS
        + [(f"A-new {n}", label, 2, n) for n, label in enumerate(UNEXPECTED_LABELS)],
    )
    assert len(list(layer.glob("state=*"))) == 4


def test_merge_materializes_batch_once_and_compares_only_ids(spark, layer, monkeypatch):
    materialized_columns = []
    original_store = workspace._store

    def record_columns(df, path):
        materialized_columns.append(df.columns)
        return original_store(df, path)

    monkeypatch.setattr(workspace, "_store", record_columns)
    assert_same_rows(merge(spark, layer, UPDATES), EXPECTED_MERGED_ROWS)
    assert ["description" in columns for columns in materialized_columns] == [
        True,
        False,
    ]


@pytest.mark.parametrize("broadcast_limit", [0, 2**20])
def test_merge_handles_inserts_updates_duplicates_and_stale_versions(
    spark, settings, layer, broadcast_limit
):
    def merge_and_get_metrics(updates: list) -> dict:
        path = write_rows(layer.parent / "updates.parquet", updates, "accident_updates")
        return upsert.merge_updates(spark, path, str(layer)).figures

    settings({workspace.BROADCAST_LIMIT_SETTING: broadcast_limit})
    assert merge_and_get_metrics([]) == {"n_changes": 0, "n_files_rewritten": 0}
    assert merge_and_get_metrics(UPDATES[-1:]) == {
        "n_changes": 1,
        "n_files_rewritten": 0,
    }
    assert merge_and_get_metrics(UPDATES) == {"n_changes": 3, "n_files_rewritten": 3}

    # The stale update for A-1 must not drop A-1 from the file that is rewritten for A-4.
    mixed_batch = [
        update(11, 1, severity=1),
        update(15, 4, state=None),
        update(13, 5, state="07"),
        update(16, 7),
    ]
    assert merge_and_get_metrics(mixed_batch * 2) == {
        "n_changes": 2,
        "n_files_rewritten": 1,
    }
    assert merge_and_get_metrics(mixed_batch) == {
        "n_changes": 0,
        "n_files_rewritten": 0,
    }
    expected = [
        *(row for row in EXPECTED_MERGED_ROWS if row[0] != "A-4"),
        ("A-4", None, 2, 15),
        ("A-7", "SC", 2, 16),
    ]
    assert_same_rows(
        read_layer(spark, str(layer)).select("id", "state", "severity", "update_id"),
        expected,
    )


def test_updates_with_null_id_or_update_id_do_not_overwrite_rows(spark, tmp_path):
    layer = tmp_path / "layer"
    rows = [make_accident(1), make_accident(id=None), make_accident(id=None)]
    upsert.store_accidents(
        spark, write_rows(tmp_path / "typed.parquet", rows, "accidents"), str(layer)
    )
    unversioned_updates = [
        update(0, n, severity=4) | {"update_id": None} for n in (1, 3)
    ]
    merged = merge(
        spark,
        layer,
        [*unversioned_updates, update(7, 2, id=None), update(8, 2, id=None)],
    )
    expected = [
        ("A-1", "SC", 2, None),
        ("A-3", "SC", 4, None),
        (None, "SC", 2, None),
        (None, "SC", 2, 8),
    ]
    assert_same_rows(merged, expected)


def test_keyed_table_handles_upserts_deletes_and_compaction(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key string, value int", ["key"], max_runs=3
    )
    assert table.read().collect() == [] and table.last_batch() is None

    expected = {}
    batches = [
        {"a": 1, "b": 1, None: 1},
        {"a": 2},
        {"b": None, None: 3},
        {"c": 4, "a": None},
        {},
        {"b": 6},
    ]
    for batch_id, changes in enumerate(batches):
        batch_df = make_dataframe(
            spark,
            [(key, value, value is None) for key, value in changes.items()],
            "key string, value int, _removed boolean",
        )
        table.upsert(batch_id, batch_df)
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert_same_rows(table.read(), expected.items())
        assert_same_rows(
            table.last_written(),
            [pair for pair in changes.items() if pair[1] is not None],
        )
    assert len(list(tmp_path.rglob("part-*"))) == len(table.read().inputFiles())
    assert (
        len(list(tmp_path.glob("*/_bucket=*"))) <= 3
        and len(list(tmp_path.glob("_manifests/*.json"))) == 2
    )

    table.upsert(1, make_dataframe(spark, [("repeated", 0)], "key string, value int"))
    make_dataframe(spark, [("c", 0)], "key string, value int").write.parquet(
        str(tmp_path / "uncommitted" / "_bucket=0")
    )
    assert_same_rows(table.read(), expected.items())
    assert_same_rows(
        table.lookup(make_dataframe(spark, [("a",), ("c",), (None,)], "key string")),
        [("c", 4), (None, 3)],
    )


def test_small_batch_reads_and_rewrites_only_part_of_large_table(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        "id bigint, value bigint",
        ["id"],
        max_runs=3,
        bucket_bytes=50_000,
    )
    table.upsert(0, spark.range(40_000).selectExpr("id", "xxhash64(id) AS value"))
    table.upsert(1, spark.range(0).selectExpr("id", "id AS value"))
    base_files = set(table.read().inputFiles())
    for batch_id in range(2, 6):
        table.upsert(
            batch_id,
            spark.range(7, 9).selectExpr(
                "id", f"{batch_id}L AS value", "id = 8 AS _removed"
            ),
        )
    matched_df = table.lookup(spark.range(7, 9))
    assert_same_rows(matched_df, [(7, 5)])
    assert len(base_files) > 10 and len(base_files & set(matched_df.inputFiles())) <= 2
    assert (
        base_files < set(table.read().inputFiles()) and table.read().count() == 39_999
    )


def test_refresh_assigns_counties_only_to_changed_accidents(spark, empty_dir, tmp_path):
    report_dir = str(tmp_path / "report")
    start_county_report(
        spark,
        write_rows(tmp_path / "typed.parquet", EXISTING_ROWS, "accidents"),
        empty_dir,
        report_dir,
    )
    ledger = CountyRisk(spark, report_dir, empty_dir).ledger
    assert ledger.last_written().count() == 5
    updates_path = write_rows(tmp_path / "updates.parquet", UPDATES, "accident_updates")
    changes_df = refresh_county_report(spark, updates_path, empty_dir, report_dir).table
    assert_same_rows(
        changes_df,
        [
            ("01001", "SC", "Lakeside", 5, 4, 0.0, 0.0, 2.0),
            ("02001", "EB", "Outpost", 0, 1, None, 1.0, 4.0),
        ],
    )
    assert ledger.last_written().count() == 4

    rerun_df = refresh_county_report(spark, updates_path, empty_dir, report_dir).table
    assert_same_rows(rerun_df.select("n_before", "n_accidents"), [(4, 4), (1, 1)])
    assert [
        row[:4] for row in read_csv_rows(tmp_path / "report" / "county_risk")[1:]
    ] == [["01001", "SC", "Lakeside", "4"], ["02001", "EB", "Outpost", "1"]]
    assert ledger.last_written().count() == 0


def test_recovers_batch_interrupted_between_ledger_and_totals_writes(
    spark, tmp_path, monkeypatch
):
    report = HourlyRisk(spark, str(tmp_path))
    original_upsert = KeyedTable.upsert
    report.apply(make_dataframe(spark, [update(1, 1), update(2, 2)], UPDATE_SCHEMA))

    def interrupt_totals_upsert(table, batch_id, df):
        if table is report.totals:
            raise KeyboardInterrupt
        original_upsert(table, batch_id, df)

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(KeyedTable, "upsert", interrupt_totals_upsert)
        report.apply(
            make_dataframe(spark, [update(3, 1, state=None, severity=4)], UPDATE_SCHEMA)
        )
    report.apply(make_dataframe(spark, [update(4, 2, start_lat=None)], UPDATE_SCHEMA))
    assert_same_rows(report.read(), [(None, NOON, 1, 1.0, 30.0)])
