"""Compare each plan with its reference SQL on sample, skewed, adversarial and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql, get_reference_sql
from tests.markets import make_adversarial_market, read_market, make_skewed_market
from tests.rows import FORCE_LARGE_DATA_CONFIG, IN_MEMORY_STATE_CONFIG, write_datasets
from tickloom.plans.catalog import PLANS

SETTINGS = {
    "sample": {},
    "skewed": {
        **FORCE_LARGE_DATA_CONFIG,
        **IN_MEMORY_STATE_CONFIG,
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.ansi.enabled": "false",
    },
    "hostile": {},
    "empty": {},
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, tmp_path_factory):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    registry = {"schema_versions": read_market(sample_dir)["schema_versions"]}
    markets = {
        "skewed": make_skewed_market(sample_dir),
        "hostile": make_adversarial_market() | registry,
        "empty": registry,
    }
    data_dirs = {"sample": sample_dir}
    for data, tables in markets.items():
        data_dirs[data] = write_datasets(tmp_path_factory.mktemp(data), **tables)

    def check_plan(name: str, data: str) -> None:
        session = spark.newSession()
        for key, value in SETTINGS[data].items():
            session.conf.set(key, value)
        result_df = PLANS[name](session, data_dirs[data])
        physical_plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert not [
            operator for operator in UNSCALABLE_OPERATORS if operator in physical_plan
        ]
        if sql := get_reference_sql(PLANS[name]):
            assert_matches_sql(result_df, sql, data_dirs[data])
        else:
            assert bool(result_df.toArrow().num_rows) == (data != "empty")

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        item.name: pool.submit(check_plan, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", PLANS)
@pytest.mark.parametrize("data", SETTINGS)
def test_plan_returns_expected_result(request, comparisons, name, data):
    comparisons[request.node.name].result()
