import pytest

from riskspark.plans import profile_reports as pr
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    ("date_range", pr.date_range, pr.DATE_RANGE_SQL),
    ("entity_counts", pr.entity_counts, pr.ENTITY_COUNTS_SQL),
    ("numeric_moments", pr.numeric_moments, pr.NUMERIC_MOMENTS_SQL),
    ("debit_credit_split", pr.debit_credit_split, pr.DEBIT_CREDIT_SPLIT_SQL),
    ("daily_volume", pr.daily_volume, pr.DAILY_VOLUME_SQL),
    ("category_counts", pr.category_counts, pr.CATEGORY_COUNTS_SQL),
    ("fraud_by_category", pr.fraud_by_category, pr.FRAUD_BY_CATEGORY_SQL),
    ("hourly_volume", pr.hourly_volume, pr.HOURLY_VOLUME_SQL),
    ("weekday_volume", pr.weekday_volume, pr.WEEKDAY_VOLUME_SQL),
    ("correlation_matrix", pr.correlation_matrix, pr.CORRELATION_MATRIX_SQL),
    ("category_channel_pivot", pr.category_channel_pivot, pr.CATEGORY_CHANNEL_PIVOT_SQL),
    ("box_stats", pr.box_stats, pr.BOX_STATS_SQL),
    ("iqr_outliers", pr.iqr_outliers, pr.IQR_OUTLIERS_SQL),
    ("fraud_by_value_decile", pr.fraud_by_value_decile, pr.FRAUD_BY_VALUE_DECILE_SQL),
    ("customer_activity", pr.customer_activity, pr.CUSTOMER_ACTIVITY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, job, sql, folder):
    base = f"{data_root}/{folder}"
    assert_same_rows(job(spark, base), duckdb_rows(base, sql), rel=1e-7)
