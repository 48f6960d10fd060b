"""Verify that plans are idempotent when rerun against the same home directory."""

import inspect
from concurrent.futures import ThreadPoolExecutor

from tests.comparison import assert_same_rows, table_to_rows
from tickloom.plans.catalog import PLANS

RETURN_ONLY_CORRECTIONS = {"bar_reflag", "bar_reenrich"}


def test_plans_are_idempotent(spark, sample_dir, tmp_path, subtests):
    def assert_idempotent(name: str) -> None:
        session = spark.newSession()
        home = str(tmp_path / name)
        # A second backfill replaces the rows the first one inserted, so only `origin` may differ.
        first_rows, second_rows = (
            table_to_rows(PLANS[name](session, sample_dir, home=home).drop("origin"))
            for _ in range(2)
        )
        assert first_rows
        assert_same_rows(
            second_rows, [] if name in RETURN_ONLY_CORRECTIONS else first_rows
        )

    plan_names = [
        name
        for name, plan in PLANS.items()
        if "home" in inspect.signature(plan).parameters
    ]
    with ThreadPoolExecutor(6) as pool:
        futures = {name: pool.submit(assert_idempotent, name) for name in plan_names}
    for name, future in futures.items():
        with subtests.test(name):
            future.result()
