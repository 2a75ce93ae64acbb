import os
from pathlib import Path

import pytest

from nearkin import build_session
from tests.frames import table

pytest.register_assert_rewrite("tests.brute_force", "tests.query_checks")


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder in TEST_DATA_DIR on which to check the queries",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("nearkin tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def posts(spark):
    """Return a factory that builds an ``(id, tokens)`` DataFrame from ids mapped to token lists or strings of words."""

    def make_posts(texts, id_type="bigint"):
        rows = [
            (key, text.split() if isinstance(text, str) else text)
            for key, text in texts.items()
        ]
        return table(spark, rows, f"id {id_type}, tokens array<string>")

    return make_posts
