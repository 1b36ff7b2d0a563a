"""Sales that were not returned in time, listed as soon as their time is up.

Sales and refunds arrive as two streams, in any order and however late, so no watermark may drop or finish a sale.
One streaming aggregate keeps, for each sale, its row and its earliest refund. Time is the greatest time that any row has
named so far. When a batch has moved it, two kinds of sales are judged: those that the batch brought or changed, and those
whose days have ended meanwhile, which a range of dates finds in the table of the state.

Every batch writes what it judged to a changelog (:mod:`lodestar.streaming.tables`), where a late refund takes a
sale off the list again. A batch that is replayed after a stop replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.session import work_dir
from lodestar.sources.tables import table_path
from lodestar.streaming.tables import ChangelogTable, table_stream

SALE = "transaction_id bigint, customer_id bigint, product_id bigint, ts timestamp_ntz, total_amount decimal(18,2), total_quantity bigint"


def streaming_unreturned_sales(spark: SparkSession, purchases_path: str, refunds_path: str, work: str, days: int = 30,
                               trigger: dict | None = None, max_files_per_trigger: int | None = None) -> ChangelogTable:
    """Judged sales with ``listed``: true where ``days`` have passed without a refund. See :func:`listed_sales`."""
    stream = lambda path: table_stream(spark, path, max_files_per_trigger=max_files_per_trigger)
    sale = [c.split()[0] for c in SALE.split(", ")]
    rows = stream(purchases_path).select("transaction_id", F.struct(*sale).alias("sale"), F.col("ts").alias("seen")).unionByName(
        stream(refunds_path).select(F.col("original_transaction_id").alias("transaction_id"), F.col("ts").alias("refunded"),
                                    F.col("ts").alias("seen")), allowMissingColumns=True)
    known = rows.groupBy("transaction_id").agg(F.max("sale").alias("sale"), F.min("refunded").alias("refunded"), F.max("seen").alias("seen"))
    known = known.withColumn("due", F.col("sale.ts") + F.expr(f"interval {int(days)} days"))

    state = ChangelogTable(f"{work}/state", ["transaction_id"], known.schema)
    clocks = ChangelogTable(f"{work}/clock", ["clock"], spark.createDataFrame([], "clock int, now timestamp_ntz").schema)
    judged = ChangelogTable(f"{work}/table", ["transaction_id"], spark.createDataFrame([], SALE + ", listed boolean").schema)

    def judge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        state.write_batch(batch, batch_id)
        changed = session.read.schema(state.schema).parquet(f"{state.path}/batch_id={int(batch_id)}")
        before = clocks.current(session, batch_id - 1).agg(F.max("now")).first()[0]
        now = max((t for t in (before, changed.agg(F.max("seen")).first()[0]) if t is not None), default=None)
        clocks.write_batch(session.createDataFrame([(0, now)], clocks.schema), batch_id)

        clock = F.lit(str(now) if now else None).cast("timestamp_ntz")
        ended = state.versions(session, batch_id).where((F.col("due") < clock) & (F.col("due") >= F.lit(str(before) if before else None).cast("timestamp_ntz")))
        latest = ended.groupBy("transaction_id").agg(F.max_by(F.struct("sale", "refunded", "due"), "batch_id").alias("last"))
        ended = latest.join(changed.select("transaction_id"), "transaction_id", "left_anti").select("last.*")
        returned = F.coalesce(F.col("refunded") <= F.col("due"), F.lit(False))
        sales = changed.select("sale", "refunded", "due").unionByName(ended).where("sale is not null")
        judged.write_batch(sales.select("sale.*", (F.coalesce(F.col("due") < clock, F.lit(False)) & ~returned).alias("listed")), batch_id)

    query = judged.query = (known.writeStream.outputMode("update").foreachBatch(judge).option("checkpointLocation", f"{work}/checkpoint")
                            .trigger(**(trigger or {"availableNow": True})).start())
    if not trigger:
        query.awaitTermination()
    return judged


def listed_sales(spark: SparkSession, judged: ChangelogTable) -> DataFrame:
    """The list as it stands; it can be read while the streams run."""
    return judged.current(spark).where("listed").drop("listed")


UNRETURNED_SALES_SQL = """
WITH clock AS (SELECT max(ts) AS now FROM (SELECT ts FROM purchases UNION ALL SELECT ts FROM refunds))
SELECT DISTINCT p.* FROM purchases p, clock
WHERE p.ts + INTERVAL 30 DAY < now AND NOT EXISTS (
  SELECT 1 FROM refunds r WHERE r.original_transaction_id = p.transaction_id AND r.ts <= p.ts + INTERVAL 30 DAY)
"""


def run_streaming_unreturned_sales(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    work = work or work_dir(spark, "streaming_unreturned_sales")
    return listed_sales(spark, streaming_unreturned_sales(spark, table_path(data_dir, "purchases"), table_path(data_dir, "refunds"), work))
