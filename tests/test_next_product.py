"""The next-product model on planted customers (made up), each with one product they always buy."""

from cartwise.plans import next_product as N
from tests.fixtures import make_shop, ts


def test_the_usual_product_ranks_first(spark):
    orders, prior, train = [], [], []
    for u in range(1, 61):
        usual = 10 + u % 3
        for k in range(1, 5):
            orders.append((10 * u + k, u, "prior" if k < 4 else "train", k, 1, 9, None if k == 1 else 7.0, ts(7 * k)))
            (prior if k < 4 else train).append((10 * u + k, usual, 1, int(k > 1)))
            if k < 4:
                prior.append((10 * u + k, 100 + (u * k) % 17, 2, 0))
    train.append((14, 500, 2, 1))          # a class that one customer alone has
    found = N.next_product_model(make_shop(spark, orders=orders, prior=prior, train=train)).collect()
    by_order = {}
    for r in found:
        by_order.setdefault((r.order_id, r.user_id), []).append(r)
    assert len(by_order) == 12
    for (order, user), rows in by_order.items():
        assert abs(sum(r.probability for r in rows) - 1) < 1e-9 and len(rows) == 4
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == [1, 2, 3, 4] and rows[0].product_id == 10 + user % 3 and rows[0].is_label


def test_nothing_reordered_gives_no_rows(spark):
    assert N.next_product_model(make_shop(spark, train=[])).collect() == []
