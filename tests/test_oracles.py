"""Jobs against their reference SQL, run by DuckDB over the same raw tables."""

import pytest

from cartwise.plans import approx
from cartwise.sources.tables import with_clean_tables
from tests.oracle import data_dir, duck


@pytest.fixture(scope="module")
def con():
    return duck(data_dir("sf0.01"))


def test_approx_product_buyers_error(spark, con):
    folder = data_dir("sf0.01")
    got = {r.product_id: (r.n_lines, r.n_buyers_est)
           for r in approx.approx_product_buyers_from(spark, folder).collect()}
    exact = dict(con.sql(with_clean_tables(
        "SELECT product_id, count(DISTINCT user_id) FROM history GROUP BY 1")).fetchall())
    assert set(got) == set(exact)
    for p, (n_lines, est) in got.items():
        assert est <= n_lines
        if exact[p] <= 100:
            assert est == exact[p]
        assert abs(est - exact[p]) <= 0.15 * exact[p]


def test_basket_quantiles_error(spark, con):
    folder = data_dir("sf0.01")
    rows = approx.approx_basket_size_quantiles_from(spark, folder).collect()
    sizes = {s: [r[0] for r in con.sql(with_clean_tables(
        f"SELECT max(add_to_cart_order) FROM clean_{s} GROUP BY order_id")).fetchall()]
        for s in ("prior", "train")}
    for r in rows:
        vals = sizes[r.source]
        n = len(vals)
        assert sum(v < r.n_items_est for v in vals) <= (r.quantile + 0.01) * n
        assert sum(v <= r.n_items_est for v in vals) >= (r.quantile - 0.01) * n
