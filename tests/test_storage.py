"""Test versioned folders and shared scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from claimlens.session import changed_settings
from claimlens.sources import storage
from claimlens.sources.versions import VersionedFolder
from tests.support import values


def test_failed_write_preserves_last_committed_version(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    folder.write(spark.range(1))
    with pytest.raises(Exception, match="lost"):
        folder.write(
            spark.range(5).select(F.raise_error("lost").cast("long").alias("id"))
        )
    assert values(folder.read(), "id") == [0]
    folder.write(spark.range(7, 8))
    assert values(folder.read(), "id") == [7]
    assert sorted(values(folder.read_all(spark.range(0).schema), "id")) == [0, 7]


def test_read_raises_when_no_version_exists(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedFolder(spark, str(tmp_path / "nothing")).read()


def test_drops_only_versions_from_current_run(spark, tmp_path):
    previous_run_version = VersionedFolder(spark, str(tmp_path)).write(spark.range(1))
    folder = VersionedFolder(spark, str(tmp_path))
    current_run_versions = [folder.write(spark.range(1)) for _ in range(3)]
    folder.drop_own_versions(keep=1)
    assert folder.finished() == [previous_run_version, current_run_versions[-1]]


def test_scratch_folder_uses_configured_shared_folder(spark, tmp_path):
    legacy_conf = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    shared_folder_conf = {storage.SHARED_FOLDER_CONF_KEY: str(tmp_path)}
    with changed_settings(spark, legacy_conf), changed_settings(
        spark, shared_folder_conf
    ):
        (tmp_path / "not-ours").mkdir()
        with storage.scratch_folder(spark, "work") as scratch_dir:
            assert Path(scratch_dir).parent == tmp_path and Path(scratch_dir).is_dir()
    assert [path.name for path in tmp_path.iterdir()] == ["not-ours"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder_config(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=storage.SHARED_FOLDER_CONF_KEY):
        storage.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
