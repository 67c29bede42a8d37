"""Check that reading a JSON document across input splits returns the same objects as a standard parser."""

import json
import random

import pytest

from blackspot.sources.json_arrays import read_array_objects

# Synthetic test strings that resemble JSON syntax.
JSON_LIKE_STRINGS = [
    "{",
    "}}",
    '"',
    "\\",
    '\\"{',
    '"features": [{',
    "\\{",
    "{{}",
    "é{名",
    "",
]


def make_nested_value(rng: random.Random, depth: int):
    if depth == 0:
        return rng.choice([*JSON_LIKE_STRINGS, 1.5, -80.123456789012, None, True])
    values = [
        make_nested_value(rng, rng.randrange(depth)) for _ in range(rng.randrange(4))
    ]
    return (
        values
        if rng.random() < 0.4
        else dict(zip(rng.sample([*JSON_LIKE_STRINGS, "features"], 3), values))
    )


def collect_array_objects(spark, input_dir) -> list[str]:
    return [
        row.value
        for row in read_array_objects(spark, str(input_dir), "features").collect()
    ]


def test_objects_are_parsed_across_split_boundaries(spark, settings, tmp_path):
    rng = random.Random(4)
    objects = [{"n": n, "content": make_nested_value(rng, 4)} for n in range(120)]
    unrelated = {"n": -1, "features": [{"n": -2}]}
    document = {
        "name": "a{b",
        "crs": unrelated,
        "links": [unrelated, unrelated],
        "features": objects[:60],
        "more": [unrelated],
    }
    (tmp_path / "indented.json").write_text(
        json.dumps(document, indent=1, ensure_ascii=False), encoding="utf-8-sig"
    )
    (tmp_path / "one line.json").write_text(
        json.dumps({"features": [None, *objects[60:]], "bbox": [0, 1]})
    )
    (tmp_path / "none.json").write_text(json.dumps({"features": [], "crs": unrelated}))
    settings({"spark.sql.files.maxPartitionBytes": 401})
    assert (
        sorted(
            map(json.loads, collect_array_objects(spark, tmp_path)),
            key=lambda obj: obj["n"],
        )
        == objects
    )


def test_malformed_object_does_not_affect_other_objects(spark, tmp_path):
    # Intentionally malformed test input.
    (tmp_path / "a.json").write_text('{"features": [{"n": 1}, {"n": ?}, {}]}')
    assert sorted(collect_array_objects(spark, tmp_path)) == [
        '{"n": ?}, ',
        '{"n":1}',
        "{}",
    ]


def test_truncated_file_is_rejected(spark, tmp_path):
    # Intentionally truncated test input.
    (tmp_path / "short.json").write_text('{"features": [{"n": 1}, {"n": 2}')
    with pytest.raises(ValueError, match="short.json"):
        collect_array_objects(spark, tmp_path)
