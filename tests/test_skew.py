"""A shop holding about a third of all orders: results stay exact and whole."""

from __future__ import annotations

import os
import shutil

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from settlewise import jobs
from settlewise.reference_sql import reference_statements
from tests.conftest import scale

STATEMENTS = reference_statements()
HOT_SHOP = 9000001


@pytest.fixture(scope="module")
def skewed(tmp_path_factory):
    """Copies of the smallest tables where the hot shop's orders are repeated under new order ids."""
    source = scale("sf0.001")
    folder = str(tmp_path_factory.mktemp("skewed"))
    for name in ("shop", "sku", "voucher_click", "traffic_log", "shop_metric"):
        shutil.copy(os.path.join(source, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    orders = pq.read_table(os.path.join(source, "voucher_order.parquet"))
    hot = orders.filter(pc.equal(orders["shop_id"], HOT_SHOP))
    copies = [orders]
    others = orders.num_rows - hot.num_rows
    for i in range(1, 20):
        if sum(t.num_rows for t in copies) - others >= others / 2:
            break
        shifted = hot.set_column(0, "order_id", pc.add(hot["order_id"], pa.scalar(i * 10**12, pa.int64())))
        copies.append(shifted)
    pq.write_table(pa.concat_tables(copies), os.path.join(folder, "voucher_order.parquet"))
    return folder


def test_heavy_hitters_under_a_hot_shop(spark, skewed):
    from settlewise.plans.warehouse import with_pay_date
    per_shop = with_pay_date(jobs.conform_orders(spark, skewed)).groupBy("dt", "shop_id").count().toPandas()
    per_shop["share"] = per_shop["count"] / per_shop.groupby("dt")["count"].transform("sum")
    got = jobs.heavy_hitter_shops(spark, skewed).toPandas()
    merged = per_shop.merge(got, on=["dt", "shop_id"], how="left")
    assert merged.loc[merged.share >= 0.05, "share_est"].notna().all()
    assert merged.loc[merged.share < 0.04, "share_est"].isna().all()
    hot = merged[(merged.shop_id == HOT_SHOP)]
    assert (hot.share_est.notna() == (hot.share >= 0.05)).all() or hot.share.min() < 0.05
