import pytest

from quintrel.llm.queries import PSEUDONYM_KEY_CONF


@pytest.fixture(scope="session")
def spark(spark):
    spark.conf.set(PSEUDONYM_KEY_CONF, "a key made up for the tests")
    return spark
