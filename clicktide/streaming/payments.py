"""Streaming jobs that reconcile payments with receipts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from clicktide.functions.predicates import has_transaction, all_not_null
from clicktide.functions.time import (
    HOUR,
    MICROSECOND,
    period_index,
    get_neighboring_periods,
    shift_timestamp,
)
from clicktide.operators.bands import Band
from clicktide.plans import payments
from clicktide.plans.payments import MATCHED, UNMATCHED_PAYMENT, UNMATCHED_RECEIPT
from clicktide.sinks.outputs import JobOutputs
from clicktide.sinks.tables import list_partition_values
from clicktide.storage import materialize
from clicktide.streaming.deadlines import DeadlineJob
from clicktide.streaming.job import StreamJob


class Reconciliation(DeadlineJob):
    """Match the feeds one-to-one into ``matched``, ``unmatched_payment`` and ``unmatched_receipt``.

    A row is reported as unmatched only once both feeds have passed its deadline, so one feed
    running ahead causes no false alerts. A match that arrives later still corrects the status.
    """

    caches_batch = True
    unique_verdicts = True

    def __init__(
        self,
        orders: DataFrame,
        receipts: DataFrame,
        output: str,
        *,
        band: Band = payments.WAIT_BAND,
    ) -> None:
        time_columns = ("payment.pay_ts", "receipt.receipt_ts")
        clock_columns = ("payment_clock", "receipt_clock")
        paired = payments.pair_transactions(
            orders,
            receipts,
            F.min(coalesce(*time_columns)).alias("since_ts"),
            *(
                F.max(column).alias(alias)
                for column, alias in zip(time_columns, clock_columns)
            ),
        )
        status = col("status")
        deadline = when(
            status == UNMATCHED_PAYMENT, shift_timestamp("pay_ts", band.after)
        ).when(status == UNMATCHED_RECEIPT, shift_timestamp("receipt_ts", band.before))
        super().__init__(
            JobOutputs(orders.sparkSession, output, "reconcile-stream", band),
            payments.classify_transactions(paired, band).withColumn(
                "due_ts", shift_timestamp(deadline, MICROSECOND)
            ),
            schema="tx_id string, status string, order_id long, pay_ts timestamp,"
            " pay_channel string, receipt_ts timestamp",
            key="tx_id",
            routes={
                name: status == name
                for name in (MATCHED, UNMATCHED_PAYMENT, UNMATCHED_RECEIPT)
            },
            clocks=clock_columns,
        )


class ReceiptMatches(StreamJob):
    """Interval-join payments to receipts within ``band`` and append the pairs to ``matched``.

    Both feeds are stored in ``history``, partitioned by hour. Each batch is joined to itself and to
    the stored rows for its transactions and hours, using the batch join that spreads a skewed key
    over many tasks. No streaming state accumulates, and a match is found however late it arrives.
    """

    needs_seq = True

    def __init__(
        self,
        orders: DataFrame,
        receipts: DataFrame,
        output: str,
        *,
        band: Band = payments.JOIN_BAND,
    ) -> None:
        outputs = JobOutputs(orders.sparkSession, output, "match-receipts-stream", band)
        super().__init__(outputs, orders, receipts)
        self.band = band
        self.history = outputs.history_table(
            "history",
            "is_payment boolean, seq long, tx_id string, order_id long, pay_channel string,"
            " ts timestamp",
            period_index("ts", HOUR),
        )
        self.matched = outputs.append_table(
            "matched",
            "pay_seq long, receipt_seq long, tx_id string, order_id long, pay_ts timestamp,"
            " pay_channel string, receipt_ts timestamp",
        )

    def prepare(self, orders: DataFrame, receipts: DataFrame) -> DataFrame:
        payment_rows = orders.drop("event_type").withColumn("is_payment", lit(True))
        receipt_rows = receipts.withColumn("is_payment", lit(False))
        combined = payment_rows.unionByName(receipt_rows, allowMissingColumns=True)
        return combined.filter(has_transaction() & all_not_null("ts"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        max_gap = max(abs(self.band.before), abs(self.band.after))
        hours = get_neighboring_periods(
            list_partition_values(batch, self.history.partition), HOUR, max_gap, max_gap
        )
        stored = self.history.before(batch_id, hours, among=batch.select("tx_id"))
        stored = materialize(stored.select(*batch.columns), "partners")

        def match_pairs(payment_side: DataFrame, receipt_side: DataFrame) -> DataFrame:
            sides = payment_side.filter("is_payment"), receipt_side.filter(
                "not is_payment"
            )
            return payments.interval_match(*sides, self.band)

        self.matched.append(
            match_pairs(batch, batch.union(stored)).union(match_pairs(stored, batch)),
            batch_id,
        )
        self.history.append(batch, batch_id)

    def result(self) -> DataFrame:
        return self.matched.read()
