"""Tests for storage locations and temporary Spark session defaults."""

import os
from pathlib import Path
from unittest.mock import Mock

import pytest

from streamlens.session import defaults
from streamlens.storage import Location, new_temp_path, get_shared_folder


def mock_spark_session(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_temp_paths_are_unique_and_under_shared_folder():
    spark = mock_spark_session("yarn", "hdfs://cluster.invalid/shared/")
    first_path = new_temp_path(spark, "run")
    second_path = new_temp_path(spark, "run")
    assert first_path != second_path
    assert first_path.startswith("hdfs://cluster.invalid/shared/streamlens/run-")


def test_only_local_session_falls_back_to_temp_folder():
    assert Path(get_shared_folder(mock_spark_session("local[2]", None))).is_dir()
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark_session("yarn", None))


def test_scratch_cleanup_removes_only_scratch_folder(spark, tmp_path):
    (tmp_path / "staged").mkdir()
    with Location(spark, str(tmp_path)).scratch("staged") as scratch:
        (scratch / "file").write_text("x")
    assert [path.name for path in tmp_path.iterdir()] == ["staged"]


@pytest.mark.parametrize("name", ["part-0", "_part-0"])
def test_fingerprint_detects_changes_with_same_file_size(spark, tmp_path, name):
    file = tmp_path / "lines[1]" / "7" / name
    file.parent.mkdir(parents=True)
    folder = Location(spark, str(tmp_path / "lines[1]"))
    fingerprints = [folder.fingerprint()]
    for mtime, text in enumerate(["one", "two"], 1):
        file.write_text(text)
        os.utime(file, (mtime, mtime))
        fingerprints.append(folder.fingerprint())
    file.rename(file.with_suffix(".txt"))
    fingerprints.append(folder.fingerprint())
    assert len(set(fingerprints)) == 4
    assert folder.fingerprint() == fingerprints[-1]


def test_defaults_respect_user_config_and_are_unset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    original_value = spark.conf.get(configured_key)
    with defaults(spark, {configured_key: "77", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            original_value,
            "5",
        )
    assert spark.conf.get(unset_key, None) is None
