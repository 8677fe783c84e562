"""As-of-arrival join of two live streams with keyed state.

Both inputs are tagged and unioned, and each key's first update (the minimum in arrival order) is
kept in the state store. A row sees the update only if it had arrived by
the row's time; the row is emitted once and never revised. This is a backward as-of join, which
Spark's stream-stream joins (watermark-bound and delayed for unmatched rows) do not express.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.shipping import ship_by_value
from feedforge.streaming.counts import updated_groups

ship_by_value(__name__)

ROW, UPDATE = "row", "update"


def _names(ddl: str) -> list[str]:
    return [p.strip().split(" ")[0] for p in ddl.split(",") if p.strip()]


def _firsts(key: str, order: list[str], most: int = 100_000):
    """Reduce a task's updates to each key's first one, holding at most about ``most`` keys at once."""

    def reduce(frames):
        kept = None
        for frame in frames:
            kept = frame if kept is None else pd.concat([kept, frame], ignore_index=True)
            kept = kept.sort_values(order, kind="stable").drop_duplicates(key)
            if len(kept) >= most:
                yield kept
                kept = None
        if kept is not None:
            yield kept

    return reduce


def arrival_join_stream(
    rows: DataFrame,
    updates: DataFrame,
    key: str,
    time_col: str,
    row_schema: str,
    order_schema: str,
    value_schema: str,
    emit: Callable[[DataFrame, int], None],
    folder: str,
    trigger: dict,
):
    """Join each streaming row to its key's first update that had arrived by the row's time.

    ``row_schema`` lists the row columns (including ``key`` and ``time_col``), ``order_schema``
    the update's order columns, led by its time in the same unit as ``time_col``, and
    ``value_schema`` the update columns to attach, all as DDL. ``emit`` gets each micro-batch's row columns
    and value columns, NULL where no update had arrived, and the batch id. Checkpoints are below ``folder``. Only a key's first update matters, so each
    task reduces its updates to one per key before they are grouped: a key with most of the
    updates costs one row per task.
    """
    row_cols, order, value_cols = _names(row_schema), _names(order_schema), _names(value_schema)
    tagged_rows = rows.select(F.lit(ROW).alias("_kind"), *row_cols)
    updates = updates.select(key, *order, *value_cols)
    updates = updates.mapInPandas(_firsts(key, order), updates.schema)
    tagged_updates = updates.select(F.lit(UPDATE).alias("_kind"), key, *order, *value_cols)
    union = tagged_rows.unionByName(tagged_updates, allowMissingColumns=True)
    spark = union.sparkSession

    def join(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        update = F.when(F.col("_kind") == UPDATE, F.struct(*order, *value_cols))
        # Keys without an update in this batch are included: their first one may have come earlier.
        new = batch.groupBy(key).agg(F.min(update).alias("first"))
        firsts = updated_groups(spark, new, key, F.min("first").alias("first"), f"{folder}/firsts", batch_id)
        arrived = F.col(f"first.{order[0]}") <= F.col(time_col)
        seen = [F.when(arrived, F.col(f"first.{c}")).alias(c) for c in value_cols]
        emit(batch.filter(F.col("_kind") == ROW).join(firsts, key, "left").select(*row_cols, *seen), batch_id)
        batch.unpersist()

    return union.writeStream.foreachBatch(join).option("checkpointLocation", f"{folder}/checkpoint").trigger(**trigger).start()
