"""Reconciliation of the shop's payments with the payment provider's receipts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from clicktide.functions.parsing import empty_to_null
from clicktide.functions.predicates import has_event_type, has_transaction, all_not_null
from clicktide.functions.time import SECOND, utc_day
from clicktide.operators.bands import Band, band_join, with_band_match
from clicktide.operators.skew import HotKeys, salted_join
from clicktide.plans.orders import PAY_DEADLINE, aggregate_order_times, with_status
from clicktide.storage import materialize

# Allowed receipt time relative to the payment time in the interval join.
JOIN_BAND = Band(before=5 * SECOND, after=3 * SECOND)
# Allowed range for reconciliation: an unmatched receipt times out after 3 s, a payment after 5 s.
WAIT_BAND = Band(before=3 * SECOND, after=5 * SECOND)

MATCHED = "matched"
UNMATCHED_PAYMENT = "unmatched_payment"
UNMATCHED_RECEIPT = "unmatched_receipt"


def extract_payments(orders: DataFrame) -> DataFrame:
    """Select order events with a transaction ID and timestamp as payments, regardless of type."""
    payments = orders.filter(has_transaction() & all_not_null("ts"))
    return payments.select("seq", "order_id", "tx_id", col("ts").alias("pay_ts"))


def extract_receipts(receipts: DataFrame) -> DataFrame:
    valid_receipts = receipts.filter(has_transaction() & all_not_null("ts"))
    return valid_receipts.select(
        "seq", "tx_id", "pay_channel", col("ts").alias("receipt_ts")
    )


def interval_match(
    orders: DataFrame, receipts: DataFrame, band: Band = JOIN_BAND
) -> DataFrame:
    """Join each payment to every receipt with the same ``tx_id`` within its time band."""
    left = extract_payments(orders).withColumnRenamed("seq", "pay_seq")
    right = extract_receipts(receipts).withColumnRenamed("seq", "receipt_seq")
    return band_join(left, right, "tx_id", "pay_ts", "receipt_ts", band).select(
        "pay_seq",
        "receipt_seq",
        "tx_id",
        "order_id",
        "pay_ts",
        "pay_channel",
        "receipt_ts",
    )


def pair_transactions(
    orders: DataFrame, receipts: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Pair each transaction's first payment with its first receipt, for batch or streaming input.

    One aggregation over both feeds replaces two deduplications and a full outer join. If ``seq`` is
    always null, as in raw text input, the earliest timestamp is chosen, with ties broken by the
    smallest ``order_id`` or ``pay_channel``.
    """
    payment_cols = ("order_id", "pay_ts")
    receipt_cols = ("pay_channel", "receipt_ts")
    left = extract_payments(orders).select(
        "tx_id", struct("seq", *payment_cols[::-1]).alias("payment")
    )
    right = extract_receipts(receipts).select(
        "tx_id", struct("seq", *receipt_cols[::-1]).alias("receipt")
    )
    return (
        left.unionByName(right, allowMissingColumns=True)
        .groupBy("tx_id")
        .agg(
            *(F.min("payment")[name].alias(name) for name in payment_cols),
            *(F.min("receipt")[name].alias(name) for name in receipt_cols),
            *extra_aggs,
        )
    )


def classify_transactions(paired: DataFrame, band: Band = WAIT_BAND) -> DataFrame:
    """Emit one matched row per ``pair_transactions`` row, or one unmatched row per side present."""
    is_matched = coalesce(band.holds("pay_ts", "receipt_ts"), lit(False))
    statuses = when(is_matched, array(lit(MATCHED))).otherwise(
        array(
            when(all_not_null("pay_ts"), UNMATCHED_PAYMENT),
            when(all_not_null("receipt_ts"), UNMATCHED_RECEIPT),
        )
    )

    def nullify_for_status(status: str, *columns: str) -> dict[str, Column]:
        return {name: when(col("status") != status, col(name)) for name in columns}

    non_key_cols = [name for name in paired.columns if name != "tx_id"]
    return (
        paired.select("tx_id", explode(statuses).alias("status"), *non_key_cols)
        .filter(all_not_null("status"))
        .withColumns(nullify_for_status(UNMATCHED_RECEIPT, "order_id", "pay_ts"))
        .withColumns(nullify_for_status(UNMATCHED_PAYMENT, "pay_channel", "receipt_ts"))
    )


def reconcile(
    orders: DataFrame, receipts: DataFrame, band: Band = WAIT_BAND
) -> DataFrame:
    """Match payments and receipts one to one, and report unmatched records on either side."""
    return classify_transactions(pair_transactions(orders, receipts), band)


def unmatched_payments(
    orders: DataFrame, receipts: DataFrame, band: Band = WAIT_BAND
) -> DataFrame:
    """Return payments with no receipt in their time band. Duplicates are checked independently."""
    flagged = with_band_match(
        extract_payments(orders),
        extract_receipts(receipts),
        "tx_id",
        "pay_ts",
        "receipt_ts",
        band,
    )
    return _select_unmatched(flagged, "has_receipt")


def unmatched_receipts(
    orders: DataFrame, receipts: DataFrame, band: Band = WAIT_BAND
) -> DataFrame:
    """Return receipts that are in no payment's time band. Duplicates are checked independently."""
    flagged = with_band_match(
        extract_receipts(receipts),
        extract_payments(orders),
        "tx_id",
        "receipt_ts",
        "pay_ts",
        band.mirrored(),
    )
    return _select_unmatched(flagged, "has_payment")


def band_report(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Count receipts per channel and day that match under each time band, or with no time limit."""
    return (
        pair_transactions(orders, receipts)
        .filter(all_not_null("receipt_ts"))
        .groupBy("pay_channel", utc_day("receipt_ts").alias("event_day"))
        .agg(
            count("*").alias("receipts"),
            count("pay_ts").alias("with_payment"),
            count_if(JOIN_BAND.holds("pay_ts", "receipt_ts")).alias("in_join_band"),
            count_if(WAIT_BAND.holds("pay_ts", "receipt_ts")).alias("in_wait_band"),
        )
    )


def double_payments(orders: DataFrame) -> DataFrame:
    """Find orders paid by multiple transactions, and transactions that paid multiple orders."""
    payments = orders.filter(
        has_event_type("pay") & all_not_null("order_id") & has_transaction()
    )
    pairs = payments.groupBy("order_id", "tx_id").agg(F.min("ts").alias("first_pay_ts"))
    with_counts = pairs = materialize(pairs, "payments")
    for key, count_col in (("order_id", "order_tx_count"), ("tx_id", "tx_order_count")):
        duplicate_keys = (
            pairs.groupBy(key)
            .agg(count("*").alias(count_col))
            .filter(col(count_col) > 1)
        )
        joined = salted_join(
            with_counts, duplicate_keys, [key], "left", HotKeys.find(pairs, [key])
        )
        with_counts = joined.fillna({count_col: 1})
    return with_counts.filter(greatest("order_tx_count", "tx_order_count") > 1).select(
        "order_id", "tx_id", "order_tx_count", "tx_order_count", "first_pay_ts"
    )


def settlement_ledger(
    orders: DataFrame,
    receipts: DataFrame,
    within: timedelta = PAY_DEADLINE,
    band: Band = WAIT_BAND,
) -> DataFrame:
    """Return each order's payment status and the settlement status of its first payment."""
    pay_sort_key = when(has_event_type("pay"), struct("ts", "seq"))
    tx_id = min_by(empty_to_null(col("tx_id")), pay_sort_key).alias("tx_id")
    ledger = materialize(
        with_status(aggregate_order_times(orders, tx_id), within), "orders"
    )
    orders_with_tx = ledger.filter(all_not_null("tx_id")).withColumn(
        "seq", col("order_id")
    )
    valid_receipts = extract_receipts(receipts)
    flagged = with_band_match(
        orders_with_tx, valid_receipts, "tx_id", "pay_ts", "receipt_ts", band
    )
    settlement = (
        when(isnull("pay_ts"), "not_due")
        .when(isnull("first_partner_ts"), "missing")
        .when(col("in_band"), "timely")
        .otherwise("off_time")
    )
    return flagged.unionByName(
        ledger.filter(isnull("tx_id")), allowMissingColumns=True
    ).select(
        "order_id",
        "create_ts",
        "pay_ts",
        "tx_id",
        "status",
        col("first_partner_ts").alias("receipt_ts"),
        settlement.alias("settlement"),
    )


def _select_unmatched(flagged: DataFrame, key_match_col: str) -> DataFrame:
    unmatched = flagged.filter(~col("in_band")).withColumn(
        key_match_col, all_not_null("first_partner_ts")
    )
    return unmatched.drop("in_band", "first_partner_ts")
