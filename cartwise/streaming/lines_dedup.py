"""Exactly-once ingestion of streamed prior order lines.

In arrival order (file, then row): a row equal to one already seen is dropped; a
row that breaks a prior_lines rule is quarantined with its rule; of the others the
first with an (order_id, product_id) is kept, and later, different ones are
quarantined.  What has been seen of a customer's orders is the state of that customer,
so a batch looks at its own customers only, however much has arrived before.

Each batch writes its rows into a folder named by its id, so a replay replaces them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.session import work_dir
from cartwise.sources.schemas import LINE_COLUMNS, LINES
from cartwise.sources.tables import RULE_LINE_CONFLICT, RULE_UNKNOWN_ORDER, local_line_rule, open_shop
from cartwise.streaming.sources import run_until_caught_up, stream_table, with_state, write_batch

KEPT = "kept"
CLASSIFIED = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LINES.fields) + ", rule string"
SEEN = "rows array<string>, kept array<string>"


def classify_lines(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """One customer's new rows without those seen before; ``rule`` is KEPT or the rule that a row breaks."""
    seen, kept = map(set, state.get) if state.exists else (set(), set())
    rows = pd.concat(list(frames)).sort_values(["_arrival_file", "_arrival_row"])
    chosen, rules = [], []
    for at, (row, line, rule) in enumerate(zip(rows["row"], rows["line"], rows["rule"])):
        if row in seen:
            continue
        seen.add(row)
        if rule == KEPT and line in kept:
            rule = RULE_LINE_CONFLICT
        elif rule == KEPT:
            kept.add(line)
        chosen.append(at)
        rules.append(rule)
    state.update((list(seen), list(kept)))
    yield rows.iloc[chosen][LINE_COLUMNS].assign(rule=rules)


def order_lines_dedup_stream(spark: SparkSession, input_dir: str, state_dir: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """All kept lines after everything that is there now; quarantined rows are under ``state_dir``/quarantine."""
    kept, quarantine = f"{state_dir}/kept", f"{state_dir}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        write_batch(rows.where(F.col("rule") == KEPT).select(*LINE_COLUMNS), kept, batch_id)
        write_batch(rows.where(F.col("rule") != KEPT), quarantine, batch_id)
        rows.unpersist()

    orders = open_shop(spark, input_dir).orders_of("prior").select("order_id", "user_id")
    rule = F.coalesce(local_line_rule(), F.when(F.col("user_id").isNull(), RULE_UNKNOWN_ORDER), F.lit(KEPT))
    lines = (stream_table(spark, input_dir, "prior_lines", max_files_per_trigger).join(orders, "order_id", "left")
             .select(*LINE_COLUMNS, "_arrival_file", "_arrival_row", rule.alias("rule"),
                     F.to_json(F.struct(*LINE_COLUMNS)).alias("row"), F.concat_ws(":", "order_id", "product_id").alias("line"),
                     # Lines of unknown orders are kept apart by order.
                     F.coalesce("user_id", "order_id").alias("_owner")))
    run_until_caught_up(with_state(lines, ["_owner"], classify_lines, CLASSIFIED, SEEN),
                        handle, f"{state_dir}/checkpoint", "update")
    return spark.read.schema(LINES).parquet(kept).select(*LINE_COLUMNS)


def order_lines_dedup_stream_from(spark: SparkSession, folder: str) -> DataFrame:
    return order_lines_dedup_stream(spark, folder, work_dir(spark, "order-lines-dedup-stream"))
