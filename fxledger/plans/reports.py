"""Report jobs over the staged tables and the published mart: ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxledger.operators import activity, causes, changes, estimates, graph, levels, lineage, mart, projection, rates, repeats, reports
from fxledger.sources.tables import Tables


def _converted(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return mart.converted_rows(t.pay_txn, t.pay_rate)


def _metrics(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return mart.global_metrics(t.pay_txn, t.pay_rate)


def _latest(spark: SparkSession, root: str) -> DataFrame:
    return mart.latest_operation(mart.eligible_transactions(Tables(spark, root).pay_txn))


def monthly_currency_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Mart measures per month and currency, senders distinct over the month."""
    return reports.monthly_currency_metrics(_converted(spark, root))


def turnover_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Daily turnover per sender country, case and padding ignored."""
    return reports.turnover_by_country(_converted(spark, root))


def turnover_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Daily turnover per transaction type."""
    return reports.turnover_by_type(_converted(spark, root))


def turnover_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Turnover by day and currency, day, currency and overall."""
    return reports.turnover_rollup(_converted(spark, root))


def cumulative_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Month-to-date turnover per currency and day."""
    return reports.cumulative_turnover(_metrics(spark, root))


def moving_average_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day moving average of turnover per currency."""
    return reports.moving_average_turnover(_metrics(spark, root))


def anomaly_days(spark: SparkSession, root: str) -> DataFrame:
    """Days whose turnover leaves three standard deviations of the prior two weeks."""
    return reports.anomaly_days(_metrics(spark, root))


def top_senders(spark: SparkSession, root: str) -> DataFrame:
    """The 100 largest senders of each month."""
    return reports.top_senders(_converted(spark, root))


def large_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest transactions of each day."""
    return reports.large_transactions(_converted(spark, root))


def net_account_flows(spark: SparkSession, root: str) -> DataFrame:
    """Money in, out and net per account and day."""
    return reports.net_account_flows(_converted(spark, root))


def counterparty_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Sender and receiver pairs that trade repeatedly."""
    return reports.counterparty_pairs(_converted(spark, root))


def turnover_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day linear-trend forecast of turnover per currency."""
    return reports.turnover_forecast(_metrics(spark, root))


def turnover_trend(spark: SparkSession, root: str) -> DataFrame:
    """Published turnover per day and its change."""
    return reports.turnover_trend(Tables(spark, root).mart_published)


def turnover_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Each currency's share of and part in the day's change."""
    return reports.turnover_drivers(Tables(spark, root).mart_published)


def rate_changes(spark: SparkSession, root: str) -> DataFrame:
    """Daily rate per currency and its change since the last single-rate day."""
    return rates.rate_changes(mart.daily_rates(Tables(spark, root).pay_rate))


def rate_triangulation(spark: SparkSession, root: str) -> DataFrame:
    """Direct rate against the rate through the second quote currency."""
    return rates.rate_triangulation(Tables(spark, root).pay_rate)


def operation_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per payment operation."""
    return activity.operation_lifecycle(Tables(spark, root).pay_txn)


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Counts of consecutive status pairs."""
    return activity.status_transitions(Tables(spark, root).pay_txn)


def status_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Operations per start day and how many end done."""
    return activity.status_funnel(Tables(spark, root).pay_txn)


def new_accounts_daily(spark: SparkSession, root: str) -> DataFrame:
    """Active senders per day, first-time and returning."""
    return activity.new_accounts_daily(mart.eligible_transactions(Tables(spark, root).pay_txn))


def weekly_retention(spark: SparkSession, root: str) -> DataFrame:
    """Weekly sender cohorts and their later activity."""
    return activity.weekly_retention(mart.eligible_transactions(Tables(spark, root).pay_txn))


def velocity_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Senders starting 20 or more operations within ten minutes."""
    return activity.velocity_alerts(Tables(spark, root).pay_txn)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Rows that arrived after their business day."""
    t = Tables(spark, root)
    return activity.late_arrivals(t.pay_txn, t.mart_published)


def approx_distinct_senders(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct senders per day and currency."""
    return estimates.approx_distinct_senders(_latest(spark, root))


def amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate amount percentiles per currency."""
    return estimates.amount_quantiles(_latest(spark, root))


def heavy_senders_approx(spark: SparkSession, root: str) -> DataFrame:
    """Senders with at least one percent of current rows."""
    return estimates.heavy_senders(_latest(spark, root))


def stratified_sample(spark: SparkSession, root: str) -> DataFrame:
    """One-percent sample of staged rows within every currency."""
    return estimates.stratified_sample(Tables(spark, root).pay_txn)


def transfer_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of accounts linked by completed transfers."""
    return graph.transfer_components(mart.eligible_transactions(Tables(spark, root).pay_txn))


def account_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of accounts over the transfer graph."""
    return graph.account_rank(_latest(spark, root))


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate ids and NULL required values in the staged tables."""
    from fxledger.operators.checks import constraint_violations as check
    from fxledger.sources.tables import RATE_COLUMNS, TXN_COLUMNS

    t = Tables(spark, root)
    txn_required = [c for c in TXN_COLUMNS if c != "transaction_dt"]
    return check(t.pay_txn, "pay_txn", "id", txn_required).unionByName(
        check(t.pay_rate, "pay_rate", "id", RATE_COLUMNS)
    )


def mart_drift(spark: SparkSession, root: str) -> DataFrame:
    """Published mart against a recomputation from today's staged data."""
    from fxledger.operators.publish import mart_drift as drift

    t = Tables(spark, root)
    return drift(t.mart_published, mart.global_metrics(t.pay_txn, t.pay_rate))


def rate_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of days without a base-currency rate, per currency."""
    return rates.rate_gaps(mart.daily_rates(Tables(spark, root).pay_rate))


def published_vs_staged_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Senders per published day and currency: stored against staged today."""
    return reports.published_vs_staged_accounts(Tables(spark, root).mart_published, _latest(spark, root))


def turnover_change_effects(spark: SparkSession, root: str) -> DataFrame:
    """Daily turnover changes split into count, size and rate effects."""
    return changes.turnover_change_effects(_converted(spark, root))


def weekly_turnover_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Weekly turnover changes by new, returned, lost, grown and shrunk senders."""
    return changes.weekly_turnover_bridge(_converted(spark, root))


def turnover_maturity(spark: SparkSession, root: str) -> DataFrame:
    """Each business day's turnover as known on every date rows arrived."""
    t = Tables(spark, root)
    return changes.turnover_maturity(mart.eligible_transactions(t.pay_txn), mart.daily_rates(t.pay_rate))


def turnover_projection(spark: SparkSession, root: str) -> DataFrame:
    """What each business day's turnover was expected to become while late rows
    were still arriving."""
    return projection.turnover_projection(turnover_maturity(spark, root))


def turnover_projection_errors(spark: SparkSession, root: str) -> DataFrame:
    """How far those expectations were off, per day of waiting."""
    return projection.projection_errors(turnover_projection(spark, root))


def turnover_change_causes(spark: SparkSession, root: str) -> DataFrame:
    """The currencies, countries and types that caused each day's change in turnover."""
    return causes.turnover_change_causes(_converted(spark, root))


def repeated_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments made again within a day under another operation id."""
    return repeats.repeated_payments(_latest(spark, root))


def message_lineage(spark: SparkSession, root: str) -> DataFrame:
    """What became of every landed message on its way to the mart."""
    t = Tables(spark, root)
    return lineage.message_lineage(t.raw_log, t.pay_txn, t.mart_published)


def turnover_levels(spark: SparkSession, root: str) -> DataFrame:
    """Runs of days on which a currency's turnover stayed on one level."""
    return levels.turnover_levels(_metrics(spark, root))
