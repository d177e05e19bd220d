"""Configure the Spark session for corpus tests so that workers can import the library."""

import pytest

from shipstop.llm.corpus import prepare_session


@pytest.fixture(scope="session")
def spark(spark):
    prepare_session(spark)
    return spark
