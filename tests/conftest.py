import os
from collections.abc import Callable, Iterator
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from swipelake.operators.joins import BROADCAST_SETTING
from swipelake.session import build_session, setting
from tests import awkward
from tests.builders import get_physical_plan, write_dataset


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "4g",
        # On inputs this small, the C2 JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Most queries run on several datasets, so cache generated code to compile it only once.
        "spark.sql.codegen.cache.maxEntries": "5000",
    }
    return build_session("swipelake-tests", "local[*]", settings)


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder that holds the sample datasets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_data(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def larger_data(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_data", "awkward_data", "empty_data"])
def any_data(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def root(tmp_path) -> str:
    """Return a temporary directory path that does not exist yet."""
    return str(tmp_path / "root")


@pytest.fixture
def plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plans of writes and checkpoints, where a job does its main work."""
    captured_plans = []

    def spy_on(target_class: type, method_name: str) -> None:
        original_method = getattr(target_class, method_name)

        def capture_plan(self, *args, **kwargs):
            captured_plans.append(
                get_physical_plan(self._df if target_class is DataFrameWriter else self)
            )
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(target_class, method_name, capture_plan)

    for method_name in ("parquet", "save"):
        spy_on(DataFrameWriter, method_name)
    spy_on(type(spark.range(0)), "checkpoint")
    return captured_plans


@pytest.fixture
def shuffled_bytes(spark) -> Iterator[Callable[[], int]]:
    """Yield a function that returns the shuffle bytes written by the test so far."""
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for local_dir in disk_block_manager.localDirsString():
            for path in Path(local_dir).rglob("shuffle_*.data"):
                with suppress(FileNotFoundError):
                    sizes[path] = path.stat().st_size
        return sizes

    existing_files = get_shuffle_file_sizes()
    with setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "false"
    ):
        yield lambda: sum(
            size
            for path, size in get_shuffle_file_sizes().items()
            if path not in existing_files
        )


@pytest.fixture
def nothing_fits_broadcast(spark):
    """Disable size-based broadcasting so joins are planned as if both sides were large."""
    config_keys = (BROADCAST_SETTING, "spark.sql.autoBroadcastJoinThreshold")
    for key in config_keys:
        spark.conf.set(key, "-1")
    yield
    for key in config_keys:
        spark.conf.unset(key)
