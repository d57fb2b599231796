"""Session helpers: locations come from the session's own settings."""

from __future__ import annotations

from tablekit.session import checkpoint_root, fresh_path, warehouse_root


def test_checkpoint_root_uses_the_configured_folder(spark):
    configured = spark.sparkContext.getCheckpointDir()
    assert configured and checkpoint_root(spark) == configured.rstrip("/")


def test_warehouse_root_comes_from_the_session(spark):
    assert warehouse_root(spark) == spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def test_fresh_paths_are_unique(scratch):
    paths = {fresh_path(scratch, "run") for _ in range(100)}
    assert len(paths) == 100 and all(p.startswith(scratch) for p in paths)
