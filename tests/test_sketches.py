"""Approximate profile queries stay inside their stated error bounds."""

from regulars.plans import profile_jobs
from regulars.schemas import DOUBLE_COLUMNS
from tests.frames import duck, scale_dir


def _clean_value(c):
    return f"CASE WHEN ({c}::VARCHAR ILIKE '%nan%') THEN NULL ELSE {c} END" if c in DOUBLE_COLUMNS else f"{c}::DOUBLE"


def test_approx_quantiles_rank_error(spark):
    folder = scale_dir("sf0.01")
    con = duck(folder)
    rows = profile_jobs.approx_order_quantiles(spark, folder).collect()
    assert len(rows) == 11 * 5
    for r in rows:
        v = _clean_value(r.column_name)
        n, below, upto = con.execute(
            f"SELECT count(x), count(*) FILTER (WHERE x < ?), count(*) FILTER (WHERE x <= ?) "
            f"FROM (SELECT {v} AS x FROM order_history) WHERE x IS NOT NULL",
            [r.value, r.value],
        ).fetchone()
        assert upto > below, f"{r.column_name}: {r.value} is not a value of the column"
        lo, hi = r.q * n - 0.01 * n, r.q * n + 0.01 * n
        assert below + 1 <= hi + 1 and upto >= lo - 1, (r.column_name, r.q, below, upto, n)


def test_approx_distinct_within_five_percent(spark):
    folder = scale_dir("sf0.01")
    con = duck(folder)
    exact = dict(
        con.execute(
            "WITH c AS (SELECT * FROM (SELECT *, count(*) AS k FROM order_history GROUP BY ALL) WHERE k = 1) "
            "SELECT strftime(order_date, '%Y-%m'), count(DISTINCT customer_id) FROM c GROUP BY 1"
        ).fetchall()
    )
    got = {r.month: r.approx_customers for r in profile_jobs.approx_distinct_customers_by_month(spark, folder).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert got[month] >= 1 and abs(got[month] - n) <= 0.05 * n
