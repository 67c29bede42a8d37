"""Tests for the outputs and metrics of the batch jobs."""

import json
from datetime import datetime

import pytest

from blackspot import cli
from blackspot.operators.cleaning import CleaningRules, clean
from blackspot.operators.features import derive_features
from blackspot.plans import chain, layers, reports
from blackspot.queries import report_steps
from blackspot.schema import ACCIDENT_COLUMNS, CSV_LINE_SCHEMA
from blackspot.sources.exports import read_export_lines, read_exports, unpack_exports
from blackspot.sources.layers import read_layer, write_layer
from tests.building import (
    CSV_HEADER,
    UNEXPECTED_LABELS,
    make_accident,
    make_csv_archive,
    csv_line,
    make_dataframe,
    write_rows,
)
from tests.comparing import (
    assert_same_rows,
    read_csv_rows,
    read_single_output_file,
    get_physical_plan,
)

ACCIDENTS = [
    make_accident(1, junction="True", severity=4, weather_condition="Rain"),
    make_accident(
        2,
        junction="True",
        stop="True",
        start_time=datetime(2021, 2, 3, 9, 5),
        weather_condition="Fair",
    ),
    make_accident(3, start_lat=31.9, weather_condition="Light Rain"),
    make_accident(4, start_lng=-97.5, weather_condition="Showers"),
    make_accident(5, state="SC "),
    make_accident(6, state=None, start_lng=-99.6, start_lat=30.4),
    make_accident(7, severity=None),
    make_accident(8, start_lat=5.0),
    make_accident(9, end_time=datetime(2023, 1, 1)),
]


def write_csv(path, records: list[dict], header: str = CSV_HEADER) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join([header, *map(csv_line, records)]))
    return str(path)


@pytest.fixture
def typed_path(tmp_path):
    return write_rows(tmp_path / "typed.parquet", ACCIDENTS, "accidents")


@pytest.fixture(scope="module")
def features_path(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("features"))
    write_layer(derive_features(clean(make_dataframe(spark, ACCIDENTS))), path)
    return path


def test_ingest_overwrites_all_existing_partitions(spark, settings, tmp_path):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    layers.ingest(
        spark,
        write_csv(tmp_path / "old.csv", [make_accident(state="EB")]),
        str(tmp_path / "typed"),
    )
    typed_df, metrics = layers.ingest(
        spark, write_csv(tmp_path / "new.csv", ACCIDENTS), str(tmp_path / "typed")
    )
    assert_same_rows(typed_df, make_dataframe(spark, ACCIDENTS))
    assert metrics == {"n_rows": 9}
    assert (tmp_path / "typed" / "state=SC").is_dir() and not (
        tmp_path / "typed" / "state=EB"
    ).exists()


def test_ingest_allows_missing_measures_but_requires_timestamp_columns(spark, tmp_path):
    record = {
        "state": "07",
        "severity": "2.7",
        "start_time": "2022-01-01 10:00",
        "end_time": None,
        "weather_timestamp": "x",
    }
    header = "State,Severity,Start_Time,End_Time,Weather_Timestamp"
    typed_df = layers.ingest(
        spark,
        write_csv(tmp_path / "few.csv", [record], header),
        str(tmp_path / "typed"),
    ).table
    assert typed_df.columns == list(record)
    assert_same_rows(typed_df, [("07", 2, datetime(2022, 1, 1, 10), None, None)])
    with pytest.raises(ValueError, match="lacks end_time"):
        layers.ingest(
            spark,
            write_csv(tmp_path / "bad.csv", [record], header.replace("End_", "Stop_")),
            str(tmp_path / "typed"),
        )


def test_ingest_fails_on_header_mismatch(spark, tmp_path):
    write_csv(tmp_path / "csv" / "a.csv", ACCIDENTS)
    write_csv(
        tmp_path / "csv" / "b.csv",
        ACCIDENTS,
        CSV_HEADER.replace("City,County", "County,City"),
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        layers.ingest(spark, str(tmp_path / "csv"), str(tmp_path / "typed"))


def test_large_export_is_split_into_part_files_with_headers(spark, tmp_path):
    archive = make_csv_archive(
        {"long.csv": [csv_line(make_accident(i)) for i in range(25)], "bare.csv": []}
    )
    unpack_exports(
        make_dataframe(spark, archive[::-1], CSV_LINE_SCHEMA),
        str(tmp_path / "csv"),
        lines_per_part=10,
    )
    parts = [
        path.read_text().splitlines() for path in (tmp_path / "csv").rglob("part-*")
    ]
    assert sorted(map(len, parts)) == [1, 7, 10, 11] and {
        lines[0] for lines in parts
    } == {CSV_HEADER}
    assert_same_rows(
        read_exports(spark, str(tmp_path / "csv")).select("id"),
        [(f"A-{i}",) for i in range(25)],
    )


def test_quarantine_validates_every_header(spark, tmp_path):
    archive = [
        *make_csv_archive({"a.csv": []}),
        ("b.csv", 1, CSV_HEADER.replace("Severity", "Impact")),
    ]
    with pytest.raises(ValueError, match="b.csv"):
        layers.quarantine(
            spark,
            write_rows(tmp_path / "lines.parquet", archive, "accident_csv"),
            str(tmp_path / "out"),
        )


def test_skewed_state_partition_is_written_by_multiple_tasks(spark, settings, tmp_path):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"})
    df = spark.range(0, 150_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS id", "if(id % 3 = 0, 'SC', string(id % 5)) AS state"
    )
    assert write_layer(df, str(tmp_path)).n_rows == 150_000
    assert len(list((tmp_path / "state=SC").glob("part-*"))) > 2


def test_downstream_layers_are_built_without_shuffle(spark, tmp_path, monkeypatch):
    typed_dir, clean_dir, features_dir = (
        str(tmp_path / name) for name in ("typed", "clean", "features")
    )
    write_layer(make_dataframe(spark, ACCIDENTS), typed_dir)
    monkeypatch.setattr(
        "blackspot.sources.layers.cluster_by_state",
        lambda _: pytest.fail("shuffled again"),
    )
    layers.clean(spark, typed_dir, clean_dir, str(tmp_path / "audit"))
    features_df = layers.build_features(spark, clean_dir, features_dir).table
    assert_same_rows(
        features_df, derive_features(clean(make_dataframe(spark, ACCIDENTS)))
    )
    assert len(features_df.inputFiles()) == 3


def test_layers_preserve_any_state_label_with_bounded_partition_count(spark, tmp_path):
    rows = [
        make_accident(i, state=label)
        for i, label in enumerate(["SC", None, *UNEXPECTED_LABELS])
    ]
    typed_dir, clean_dir, features_dir = (
        str(tmp_path / name) for name in ("typed", "clean", "features")
    )
    layers.ingest(spark, write_csv(tmp_path / "a.csv", rows), typed_dir)
    layers.clean(spark, typed_dir, clean_dir, str(tmp_path / "audit"))
    features_df = layers.build_features(spark, clean_dir, features_dir).table
    assert_same_rows(
        features_df.select("id", "state"), [(row["id"], row["state"]) for row in rows]
    )
    assert len(list(tmp_path.glob("*/state=*"))) == 3 * 3
    assert [
        row.id
        for row in layers.extract_state_year(spark, typed_dir, "_other", 2022).collect()
    ] == ["A-4"]


def test_line_numbers_are_preserved_across_splits_and_part_files(
    spark, settings, tmp_path
):
    archive = make_csv_archive(
        {"long 1%.csv": [str(i) * (i % 90) for i in range(400)], "bare.csv": []}
    )
    unpack_exports(
        make_dataframe(spark, archive, CSV_LINE_SCHEMA),
        str(tmp_path / "csv"),
        lines_per_part=35,
    )
    settings(
        {
            "spark.sql.files.maxPartitionBytes": 2000,
            "spark.sql.files.openCostInBytes": 100,
        }
    )
    assert_same_rows(read_export_lines(spark, str(tmp_path / "csv")), archive)


def test_checked_ingest_reconciles_line_counts_and_is_idempotent(spark, tmp_path):
    valid_line = csv_line(make_accident(1))
    invalid_line = csv_line(make_accident(2, severity="high"))
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "a.csv").write_text(
        "\r\n".join([CSV_HEADER, valid_line, "", "A-3,short", valid_line, invalid_line])
    )
    for _ in range(2):
        lines, metrics = layers.checked_ingest(
            spark, str(tmp_path / "csv"), str(tmp_path / "out")
        )
    assert metrics == {"loaded": 2, "quarantined": 2, "blank": 1}
    assert read_csv_rows(tmp_path / "out" / "lines_per_file")[1:] == [
        ["a.csv", "2", "2", "1"]
    ]
    expected = [
        (2, "loaded", None),
        (4, "field_count", "A-3,short"),
        (5, "loaded", None),
        (6, "bad_value", invalid_line),
    ]
    assert_same_rows(lines.select("line_no", "status", "line_text"), expected)
    assert read_layer(spark, str(tmp_path / "out" / "layer")).columns == [
        *ACCIDENT_COLUMNS,
        "file_name",
        "line_no",
    ]

    write_csv(
        tmp_path / "csv" / "b.csv",
        ACCIDENTS,
        CSV_HEADER.replace("City,County", "County,City"),
    )
    with pytest.raises(ValueError, match="b.csv"):
        layers.checked_ingest(spark, str(tmp_path / "csv"), str(tmp_path / "out"))


@pytest.mark.parametrize(
    "name",
    [
        "risk_by_hour",
        "risk_by_day_of_week",
        "risk_by_month",
        "risk_by_year",
        "severity_distribution",
    ],
)
def test_reports_are_sorted_by_key(spark, awkward_dir, name):
    keys = [
        row[0]
        for row in getattr(report_steps, name)(spark, awkward_dir).collect()
        if row[0] is not None
    ]
    assert len(keys) > 3 and keys == sorted(keys)


def test_layer_without_stored_schema_preserves_leading_zeros(spark, tmp_path):
    make_dataframe(spark, [make_accident(state="07")]).write.partitionBy(
        "state"
    ).parquet(str(tmp_path / "layer"))
    assert read_layer(spark, str(tmp_path / "layer")).first().state == "07"


def test_extract_uses_partition_pruning(spark, tmp_path):
    write_layer(
        make_dataframe(spark, [*ACCIDENTS, make_accident(10, state="EB")]),
        str(tmp_path),
    )
    for path in (tmp_path / "state=EB").glob("part-*"):
        path.write_text("made-up damage that would fail any read")
    extract = layers.extract_state_year(spark, str(tmp_path), "SC", 2021)
    assert [row.id for row in extract.collect()] == ["A-2"]
    assert "PartitionFilters: [isnotnull(state" in get_physical_plan(extract)


def test_profile_writes_json_report(spark, tmp_path):
    write_layer(make_dataframe(spark, ACCIDENTS).drop("city"), str(tmp_path / "typed"))
    metrics = layers.profile(
        spark, str(tmp_path / "typed"), str(tmp_path / "profile")
    ).figures
    report = json.loads(read_single_output_file(tmp_path / "profile"))
    assert metrics == report
    null_rates = report.pop("null_rates_key_cols")
    assert report == {
        "n_rows": 9,
        "n_cols": len(ACCIDENT_COLUMNS) - 1,
        "date_min": "2021-02-03 09:05:00",
        "date_max": "2022-06-01 12:00:00",
        "severity_distribution": {"(null)": 1, "2": 7, "4": 1},
        "top10_states": {"SC": 7, "(null)": 1, "SC ": 1},
    }
    assert len(null_rates) == 15 and (
        null_rates["severity"],
        null_rates["county"],
        null_rates["humidity_pct"],
    ) == (0.1111, 0.0, 1.0)


def test_clean_writes_audit_report(spark, typed_path, tmp_path):
    metrics = layers.clean(
        spark, typed_path, str(tmp_path / "clean"), str(tmp_path / "audit")
    ).figures
    assert metrics.pop("n_rows") == 6
    assert (
        metrics
        == json.loads(read_single_output_file(tmp_path / "audit"))
        == {
            "row_counts": {
                "input": 9,
                "after_required_notnull": 8,
                "after_coord_bbox": 7,
                "after_duration_filter": 6,
                "output": 6,
            },
            "dropped_total": 3,
            "weather_group_distribution": {"Rain": 3, "Unknown": 2, "Clear": 1},
        }
    )
    assert layers.build_features(
        spark, str(tmp_path / "clean"), str(tmp_path / "features")
    ).figures == {"n_rows": 6, "n_columns": 37}


def test_cleaning_rules_are_configurable(spark):
    rules = CleaningRules(required=("state",), lat_range=(0, 31), max_duration_min=1e9)
    assert sorted(
        row.id for row in clean(make_dataframe(spark, ACCIDENTS), rules).collect()
    ) == [f"A-{n}" for n in (1, 2, 4, 5, 7, 8, 9)]


def test_risk_reports_are_written_as_sorted_csv(spark, features_path, tmp_path):
    assert reports.risk_reports(spark, features_path, str(tmp_path)).figures == {
        "n_accidents": 6,
        "high_risk_rate": 0.1667,
    }
    assert len(list(tmp_path.glob("risk_by_*"))) == 6
    assert read_csv_rows(tmp_path / "risk_by_hour") == [
        ["hour", "n_accidents", "high_risk_rate", "avg_duration_min"],
        ["9", "1", "0.0", "30.0"],
        ["12", "5", "0.2", "30.0"],
    ]
    assert [row[0] for row in read_csv_rows(tmp_path / "risk_by_weather_group")] == [
        "weather_group",
        "Rain",
        "Unknown",
        "Clear",
    ]
    assert read_csv_rows(tmp_path / "risk_by_road_flag")[1:] == [
        ["junction", "2", "0.5", "0.0"],
        ["stop", "1", "0.0", "0.2"],
    ]


def test_county_report_includes_state_mismatch_audit(
    spark, features_path, empty_dir, tmp_path
):
    metrics = reports.county_report(
        spark, features_path, empty_dir, str(tmp_path)
    ).figures
    assert metrics == {
        "n_total": 6,
        "n_joined": 5,
        "n_outside": 1,
        "n_mismatch_records": 2,
        "n_mismatch_pairs": 2,
    }
    assert read_csv_rows(tmp_path / "county_risk")[1:] == [
        ["01001", "SC", "Lakeside", "3", "0.3333", "2.667"],
        ["01003", "SC", 'Peña "Alta", Upper', "1", "0.0", "2.0"],
        ["02001", "EB", "Outpost", "1", "0.0", "2.0"],
    ]
    assert read_csv_rows(tmp_path / "state_mismatch") == [
        ["labeled_state", "poly_state", "count"],
        ["SC", "EB", "1"],
        ["SC ", "SC", "1"],
    ]


def test_state_report_counts_uncleaned_rows(spark, typed_path, empty_dir, tmp_path):
    metrics = reports.state_report(
        spark, typed_path, empty_dir, str(tmp_path / "report")
    ).figures
    assert read_csv_rows(tmp_path / "report")[1:] == [
        ["Lakeside", "4", "0.25"],
        ['Peña "Alta", Upper', "1", "0.0"],
    ]
    assert list(metrics.pop("busiest").values()) == [4, 1]
    assert metrics == {
        "state": "SC",
        "n_in_counties": 2,
        "n_out_counties": 1,
        "n_out_records": 1,
    }


def test_state_report_is_empty_for_unknown_state(
    spark, typed_path, empty_dir, tmp_path
):
    assert reports.state_report(
        spark, typed_path, empty_dir, str(tmp_path / "report"), state="SC "
    ).table.isEmpty()
    assert read_csv_rows(tmp_path / "report") == [
        ["county", "n_accidents", "high_risk_rate"]
    ]


def test_state_label_repair_is_idempotent(spark, typed_path, empty_dir, tmp_path):
    first_df = layers.repair_labels(
        spark, typed_path, empty_dir, str(tmp_path / "once"), str(tmp_path / "audit")
    ).table
    audit_df = spark.read.parquet(str(tmp_path / "audit")).select(
        "id", "state", "status"
    )
    assert_same_rows(
        audit_df,
        [
            ("A-4", "EB", "corrected"),
            ("A-5", "SC", "corrected"),
            ("A-6", None, "unlocated"),
        ],
    )
    second_df = layers.repair_labels(
        spark,
        str(tmp_path / "once"),
        empty_dir,
        str(tmp_path / "twice"),
        str(tmp_path / "audit"),
    ).table
    assert_same_rows(second_df.select("id", "state"), first_df.select("id", "state"))
    assert_same_rows(
        *(
            read_layer(spark, str(tmp_path / name)).drop("labeled_state", "status")
            for name in ("once", "twice")
        )
    )


def test_sample_weights_sum_to_deduplicated_accident_count(spark, tmp_path):
    rows = [make_accident(i, state="SC" if i % 4 else None) for i in range(130)]
    sample = layers.draw_sample(
        spark,
        write_rows(tmp_path / "typed.parquet", rows * 2, "accidents"),
        str(tmp_path / "sample"),
    ).table
    assert_same_rows(
        sample.groupBy("state").agg({"weight": "sum"}), [("SC", 97.0), (None, 33.0)]
    )
    assert sample.count() == 10 + 4


def test_pipeline_resumes_from_first_incomplete_stage(
    spark, empty_dir, tmp_path, monkeypatch
):
    write_csv(tmp_path / "csv" / "a.csv", ACCIDENTS)

    def run_pipeline():
        classes, stages = chain.csv_to_map(
            spark, str(tmp_path / "csv"), empty_dir, str(tmp_path / "out")
        )
        return classes.filter(
            "layer = 'count' AND geoid = '01001'"
        ).first().n_accidents, list(stages)

    def write_features_then_interrupt(spark, clean_path, features_path):
        derive_features(read_layer(spark, clean_path)).write.partitionBy(
            "state"
        ).parquet(features_path)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(layers, "build_features", write_features_then_interrupt)
        run_pipeline()
    assert run_pipeline() == (
        3,
        ["features", "risk_reports", "county_report", "map_layers"],
    )
    assert run_pipeline() == (3, [])

    write_csv(tmp_path / "csv" / "b.csv", [make_accident(10)])
    n_accidents, stages = run_pipeline()
    assert (n_accidents, stages[0], len(stages)) == (4, "ingest", 7)


def test_cli_runs_job_and_prints_metrics(spark, typed_path, tmp_path, capsys):
    cli.main(["sample", typed_path, str(tmp_path / "sample"), "--one-in", "1"])
    assert json.loads(capsys.readouterr().out) == {"n_rows": 6}


def test_cli_runs_predefined_query(spark, empty_dir, tmp_path, capsys):
    cli.main(["query", "risk.hour_weekday_risk", empty_dir, str(tmp_path)])
    assert json.loads(capsys.readouterr().out) == {"n_rows": 168}


def test_cli_trains_model_from_feature_layer(spark, features_path, tmp_path, capsys):
    cli.main(["release-model", features_path, str(tmp_path), "--algorithm", "forest"])
    assert json.loads(capsys.readouterr().out) == {"n_train": 6}
