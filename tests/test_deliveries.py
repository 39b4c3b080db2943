"""Jobs see the files that are there when they start, and streams survive a stop."""

import os
import shutil

from cartwise.sources.tables import delivered_files, open_shop
from cartwise.streaming.lines_dedup import order_lines_dedup_stream
from tests.fixtures import make_shop, rows


def written(spark, folder):
    for name, table in make_shop(spark).raw.items():
        table.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_a_new_file_counts_at_the_next_call(spark, scratch_dir):
    folder = written(spark, scratch_dir)
    before, files = open_shop(spark, folder).orders.count(), delivered_files(spark, folder)
    extra = open_shop(spark, folder).raw["shop_orders"].where("order_id = 101").selectExpr(
        "order_id + 9000 AS order_id", "user_id + 9000 AS user_id", "eval_set", "order_number", "order_dow",
        "order_hour_of_day", "days_since_prior_order", "placed_at")
    extra.write.parquet(f"{folder}/more")
    part = next(f for f in os.listdir(f"{folder}/more") if f.endswith(".parquet"))
    shutil.copy(f"{folder}/more/{part}", f"{folder}/shop_orders.parquet/part-new.parquet")
    assert open_shop(spark, folder).orders.count() == before + 1
    assert delivered_files(spark, folder) != files


def test_line_stream_restarts_after_a_stop_in_its_first_batch(spark, scratch_dir):
    folder = written(spark, f"{scratch_dir}/in")
    whole = rows(order_lines_dedup_stream(spark, folder, f"{scratch_dir}/whole"))
    os.makedirs(f"{scratch_dir}/stopped/landed/batch_id=0/_temporary/0")
    assert rows(order_lines_dedup_stream(spark, folder, f"{scratch_dir}/stopped")) == whole
