import pytest

from logpulse.llm.tables import text_session


@pytest.fixture(autouse=True)
def _text_session(spark):
    text_session(spark)
