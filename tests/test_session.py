from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from swipelake.session import (
    SHARED_FOLDER_SETTING,
    run_folder,
    run_concurrently,
    shared_folder,
    short_lived_stages,
    stage,
)


def test_run_folders_and_staging_use_configured_shared_folder(spark, root, monkeypatch):
    original_get = spark.conf.get

    def fake_get(key, *default):
        return root if key == SHARED_FOLDER_SETTING else original_get(key, *default)

    monkeypatch.setattr(spark.conf, "get", fake_get)
    assert run_folder(spark, "a").startswith(f"{root}/a-")
    assert run_folder(spark, "a") != run_folder(spark, "a")
    assert stage(spark.range(3)).count() == 3 and list(Path(root).rglob("part-*"))


def test_staging_context_cleans_up_only_its_own_files(spark):
    outer_df = stage(spark.range(3))
    with short_lived_stages(spark):
        (scoped_df,) = run_concurrently(spark, [lambda: stage(spark.range(5))])
        staged_paths = [Path(urlparse(uri).path) for uri in scoped_df.inputFiles()]
        assert staged_paths and all(path.exists() for path in staged_paths)
    assert not any(path.exists() for path in staged_paths)
    assert outer_df.count() == 3 and stage(spark.range(2)).count() == 2


def test_shared_folder_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
