"""Shared fixtures: a local SparkSession and the test datasets."""

import os

import pytest

from tests.odd_tables import build_edge_case_tables
from tests.support import TINY_LIMITS, Tables, settings
from variantry.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "3g",
            # The shared session runs thousands of queries and would otherwise retain the last 1,000 query plans.
            "spark.sql.ui.retainedExecutions": "20",
            "spark.default.parallelism": "4",
            "spark.sql.shuffle.partitions": "4",
            # Fail on codegen compilation errors instead of falling back to slower execution.
            "spark.sql.codegen.fallback": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    """Return the sample tables. Set ``TEST_DATA_SET`` to use a different subdirectory of ``TEST_DATA_DIR``."""
    return Tables(
        os.path.join(
            os.environ["TEST_DATA_DIR"], os.environ.get("TEST_DATA_SET", "sf0.01")
        )
    )


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Return small tables that cover edge cases."""
    return Tables.write(tmp_path_factory.mktemp("odd"), **build_edge_case_tables())


@pytest.fixture
def tiny_limits(spark):
    """Lower the thresholds so small inputs exercise the code paths for hot keys, large lookups and large files."""
    with settings(spark, TINY_LIMITS):
        yield


@pytest.fixture(params=["sample", "odd", "odd-as-if-huge"])
def tables(request):
    """Parametrize over each dataset, running the edge-case tables a second time with :func:`tiny_limits`."""
    if request.param == "odd-as-if-huge":
        request.getfixturevalue("tiny_limits")
    return request.getfixturevalue(request.param.partition("-")[0])
