"""Annotated examples read from JSON lines in the training-tuple and object layouts."""

import json

import pytest

from billsift.sources.annotations import malformed_annotation_lines, numbered_lines, read_annotation_lines


@pytest.fixture()
def small_blocks(spark):
    """Files are read in blocks of 100 bytes."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_lines_of_split_files_are_numbered(spark, tmp_path, small_blocks):
    files = {f"{name}.txt": [f"{name}-{k}" + "." * (k * 7 % 90) for k in range(1, n + 1)] for name, n in (("a", 60), ("b", 1), ("c", 200))}
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    found = numbered_lines(spark, str(tmp_path))
    assert found.rdd.getNumPartitions() > 1
    rows = {(r.file.rsplit("/", 1)[1], r.line_no): r.value for r in found.collect()}
    assert rows == {(name, k): line for name, lines in files.items() for k, line in enumerate(lines, 1)}


def test_malformed_lines_keep_number_and_reason(spark, tmp_path, small_blocks):
    # Made-up examples, some of them broken on purpose.
    good = json.dumps(["Bags: 12", {"entities": [[6, 8, "BAGS"]]}])
    lines = [
        good, "", "{broken", good, json.dumps({"entities": []}), json.dumps(["Bags: 12", {}]), json.dumps(["Bags: 12"]),
        json.dumps(["Bags: 12", {"entities": [[6, 8]]}]), json.dumps(["Bags: 12", {"entities": [["x", 8, "BAGS"]]}]), "17", good,
    ]
    (tmp_path / "ex.jsonl").write_text("\n".join(lines) + "\n")
    found = sorted((r.line_no, r.reason, r.value) for r in malformed_annotation_lines(spark, str(tmp_path)).collect())
    reasons = {
        2: "blank line", 3: "not JSON", 5: "no text", 6: "no list of entities", 7: "no list of entities",
        8: "an entity is not [start, end, label]", 9: "an entity is not [start, end, label]", 10: "no text",
    }
    assert found == [(k, reason, lines[k - 1]) for k, reason in reasons.items()]
    assert read_annotation_lines(spark, str(tmp_path)).count() == 3
