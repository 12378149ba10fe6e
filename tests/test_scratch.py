"""Test that intermediate tables are cleaned up at the right time without deleting unrelated files."""

import subprocess
import sys
import time
from pathlib import Path

import pytest

from matinee.sources.scratch import materialize, scratch_folder, scratch_scope

APPLICATION_SCRIPT = """
import sys
from matinee.session import start_session
from matinee.sources.scratch import materialize, shared_folder

spark = start_session("local[1]", {"spark.checkpoint.dir": sys.argv[1]} if sys.argv[1:] else {})
print(shared_folder(spark))
assert materialize(spark.range(3)).count() == 3
"""


def run_app_and_get_shared_dir(*args: str) -> Path:
    """Run a Spark app and return its shared directory. The JVM inherits the pipes, so this also waits for it."""
    command = [sys.executable, "-c", APPLICATION_SCRIPT, *args]
    root = Path(__file__).parents[1]
    result = subprocess.run(
        command, cwd=root, capture_output=True, text=True, check=True, timeout=300
    )
    return Path(result.stdout.splitlines()[-1])


def test_scratch_scope_deletes_only_its_own_dirs_on_error(spark):
    (outer := Path(scratch_folder(spark, "outer"))).mkdir()
    with pytest.raises(KeyError), scratch_scope(spark):
        (inner := Path(scratch_folder(spark, "inner"))).mkdir(parents=True)
        raise KeyError
    assert outer.exists() and not inner.exists()


def test_materialize_cleans_up_shuffle_files(spark):
    def list_shuffle_files() -> set[Path]:
        return {path for root in local_dirs for path in root.glob("*/shuffle_*")}

    local_dirs = [
        Path(root.getPath())
        for root in spark._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    ]
    initial_files = list_shuffle_files()
    materialize(spark.range(100).repartition(3))
    deadline = time.monotonic() + 10
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert list_shuffle_files() <= initial_files


def test_temporary_shared_dir_is_deleted_on_exit(tmp_path, monkeypatch):
    # Ignore the host's Spark defaults, which may configure a shared directory.
    monkeypatch.setenv("SPARK_CONF_DIR", str(tmp_path))
    shared_dir = run_app_and_get_shared_dir()
    assert shared_dir.name.startswith("matinee-") and not shared_dir.exists()


def test_cleanup_preserves_unrelated_files_in_configured_shared_dir(tmp_path):
    (tmp_path / "theirs").touch()
    assert run_app_and_get_shared_dir(str(tmp_path)) == tmp_path
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == ["theirs"]
