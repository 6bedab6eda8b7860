from __future__ import annotations

import json
import os

import pytest
from pyspark.errors import PySparkException

from skyledger.llm.stages import fingerprint_files, resume_stages


def make_filter_stage(name: str, condition: str, calls: list[str]):
    def apply_filter(df):
        calls.append(name)
        return df.filter(condition)

    return name, apply_filter


def test_rerun_resumes_from_failed_stage(spark, tmp_path):
    docs_df, calls = spark.range(10), []
    even_stage = make_filter_stage("even", "id % 2 = 0", calls)
    with pytest.raises(PySparkException):
        resume_stages(
            docs_df,
            [
                even_stage,
                make_filter_stage("small", "assert_true(id < 8) IS NULL", calls),
            ],
            str(tmp_path),
        )
    result_df = resume_stages(
        docs_df,
        [even_stage, make_filter_stage("small", "id < 5", calls)],
        str(tmp_path),
    )
    assert sorted(row.id for row in result_df.collect()) == [0, 2, 4]
    assert calls == ["even", "small", "small"]
    manifest = json.loads((tmp_path / "stages.json").read_text())
    assert [(entry["stage"], entry["rows"]) for entry in manifest] == [
        ("even", 5),
        ("small", 3),
    ]


def test_replacing_stage_recomputes_downstream_stages(spark, tmp_path):
    docs_df, calls = spark.range(10), []
    small_stage = make_filter_stage("small", "id < 5", calls)
    assert resume_stages(
        docs_df, [make_filter_stage("none", "false", calls), small_stage], str(tmp_path)
    ).isEmpty()
    assert (
        resume_stages(
            docs_df,
            [make_filter_stage("odd", "id % 2 = 1", calls), small_stage],
            str(tmp_path),
        ).count()
        == 2
    )
    assert calls == ["none", "small", "odd", "small"]


def test_fingerprint_changes_when_file_is_added_or_modified(spark, tmp_path):
    fingerprints = [fingerprint_files(spark, [str(tmp_path)])]
    (tmp_path / "part").write_text("a")
    fingerprints += [fingerprint_files(spark, [str(tmp_path)]) for _ in range(2)]
    os.utime(tmp_path / "part", (1, 1))
    fingerprints.append(fingerprint_files(spark, [str(tmp_path)]))
    assert fingerprints[1] == fingerprints[2]
    assert len(set(fingerprints)) == 3
