import pytest
from pyspark.sql import SparkSession

from riglake.session import configure
from tests.support import start_spark


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return configure(start_spark(tmp_path_factory.mktemp("spark")))
