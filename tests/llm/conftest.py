import re
from types import ModuleType

import pytest
from pyspark.cloudpickle import CloudPickler


@pytest.fixture(autouse=True)
def tasks_need_no_installed_package(monkeypatch):
    """Fail if a task refers to a part of the library that would not travel with it."""
    reduce = CloudPickler.reducer_override

    def checked(pickler, value):
        home = (
            value.__name__
            if isinstance(value, ModuleType)
            else getattr(value, "__module__", "")
        )
        assert not re.match(
            r"swipelake\.(?!llm)", str(home)
        ), f"A task refers to {home}."
        return reduce(pickler, value)

    monkeypatch.setattr(CloudPickler, "reducer_override", checked)
