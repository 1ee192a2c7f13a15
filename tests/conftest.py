import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pytest

from lifeledger import queries
from lifeledger.session import build_session
from tests.awkward import write_edge_case_register
from tests.samples import write_register

pytest.register_assert_rewrite("tests.comparison")

MAX_CONCURRENT_QUERIES = 4


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # The queries are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Generated code that doesn't compile must fail a test, not just slow a job down.
        "spark.sql.codegen.fallback": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the folder containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_register(data_root) -> Path:
    """Return a register of about 30,000 records with realistic names, places and data errors."""
    return data_root / "sf0.01"


@pytest.fixture(scope="session")
def awkward_register(tmp_path_factory) -> Path:
    return write_edge_case_register(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_register(tmp_path_factory) -> Path:
    return write_register(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def register(request) -> Path:
    """Resolve the register fixture named by an indirect parameter."""
    return request.getfixturevalue(request.param)


class QueryResult(NamedTuple):
    dtypes: list[tuple[str, str]]
    rows: pa.Table


@pytest.fixture(scope="module")
def started_queries(spark, request) -> Iterator[dict[str, Future]]:
    """Run a test module's queries concurrently, since one small query leaves most cores idle."""

    def run_query(name: str, data_dir: Path) -> QueryResult:
        result_df = queries.get_queries()[name](spark, str(data_dir))
        return QueryResult(result_df.dtypes, result_df.toArrow())

    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    futures = {}
    for test in request.session.items:
        if test.module is request.module and "outcome" in test.fixturenames:
            params = test.callspec.params
            data_dir = request.getfixturevalue(params["register"])
            futures[test.nodeid] = pool.submit(run_query, params["name"], data_dir)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(started_queries, request) -> QueryResult:
    """Return the query result for the test's `name` and `register` parameters."""
    return started_queries.pop(request.node.nodeid).result()
