"""Test that published views match their models and reflect later loads in other sessions."""

from tests.support import WEDNESDAY, row_multiset, create_df, shift, daily_tips_row
from tippool.plans.bootstrap import bootstrap
from tippool.plans.build import build_warehouse
from tippool.plans.publish import PAYOUT_TABLE
from tippool.plans.trials import create_scratch_warehouse
from tippool.schemas import DAILY_TIPS, RAW_TABLES, SHIFTS
from tippool.storage.warehouse import Warehouse

MODELS = {
    "staging.stg_shifts": "staged_shifts",
    "staging.stg_daily_tips": "staged_tips",
    "staging.stg_audit_log": "staged_audit_log",
    "staging.int_daily_tip_pool": "daily_tip_pool",
    "staging.int_employee_daily_hours": "employee_daily_hours",
    f"mart.{PAYOUT_TABLE}": "daily_payouts",
}


def test_published_models_match_their_dataframes(spark, odd_data):
    warehouse = create_scratch_warehouse(spark, odd_data.path, RAW_TABLES)
    outlier_shifts = [shift("Ana", hours=1e13), shift("Ana"), shift("Ben", hours=1e30)]
    warehouse.shifts.append(create_df(spark, SHIFTS, outlier_shifts))
    models = build_warehouse(warehouse)
    reader_session = spark.newSession()
    for name, model in MODELS.items():
        published = reader_session.table(f"{warehouse.name}_{name}")
        expected = getattr(models, model)
        assert dict(published.dtypes) == dict(expected.dtypes)
        assert row_multiset(published, *expected.columns) == row_multiset(expected)


def test_views_reflect_later_loads_and_are_replaced_on_republish(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "Ana's tips"), "diner")
    reader_session = spark.newSession()
    bootstrap(warehouse)
    build_warehouse(warehouse)

    def query_pools():
        return row_multiset(
            reader_session.sql(
                "SELECT total_tip_pool FROM diner_staging.int_daily_tip_pool"
            )
        )

    assert query_pools() == {}
    warehouse.shifts.append(create_df(spark, SHIFTS, [shift("Ana", day=WEDNESDAY)]))
    warehouse.daily_tips.append(
        create_df(spark, DAILY_TIPS, [daily_tips_row(100.0, day=WEDNESDAY)])
    )
    assert query_pools() == {(19,): 1}
    assert reader_session.table("diner_raw.shifts").count() == 1

    build_warehouse(warehouse, rate=0.25)
    assert (
        query_pools()
        == row_multiset(
            reader_session.table(f"diner_mart.{PAYOUT_TABLE}"), "total_payout"
        )
        == {(25,): 1}
    )
