import re

import pytest
from pyspark.serializers import CloudPickleSerializer


@pytest.fixture(autouse=True)
def executors_lack_the_package(monkeypatch):
    """Fail if code pickled for executors would import library modules outside ``hopstrata.llm``."""
    original_dumps = CloudPickleSerializer.dumps

    def checked_dumps(self, value):
        pickled = original_dumps(self, value)
        assert not re.findall(rb"hopstrata\.(?!llm)[\w.]+", pickled)
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", checked_dumps)
