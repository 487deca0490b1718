"""Streaming jobs run to completion over a folder of tables.

Each function starts the job with an `availableNow` trigger, so it processes
every record present and stops; its checkpoint and tables live in a new folder
under `spark.checkpoint.dir` unless `work` names one (pass the same `work` to
resume a stopped run). The returned DataFrame reads the job's output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystream.functions.columns import to_double
from tallystream.plans.logs import RESET_AT
from tallystream.session import run_folder
from tallystream.streaming import audience, debits
from tallystream.streaming import ledger as sledger
from tallystream.streaming import logs as slogs
from tallystream.streaming import settlement as ssettlement
from tallystream.streaming import tables as stables
from tallystream.streaming import visits


def ledger_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Stream transfers into the double-entry ledger; returns the balance table."""
    work = work or run_folder(spark, "ledger")
    sledger.run_ledger(spark, folder, work)
    return sledger.read_ledger(spark, work).select("account", to_double("balance").alias("balance"))


def deposit_store_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Stream the amounts topic into a keyed deposit store; returns the store."""
    work = work or run_folder(spark, "deposits")
    sledger.run_deposit_store(spark, folder, work)
    return sledger.read_deposit_store(spark, work).select("account", "total", "deposits")


def transfer_stream_metrics(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Per micro-batch metrics of the transfer stream."""
    work = work or run_folder(spark, "transfer-metrics")
    sledger.run_transfer_metrics(spark, folder, work)
    return sledger.read_transfer_metrics(spark, work)


def relay_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Copy the text-message topic to a clean log; returns the clean log."""
    work = work or run_folder(spark, "relay")
    slogs.run_relay(spark, folder, work)
    return slogs.read_relay(spark, work)


def transfer_intake_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Decode the JSON transfer topic; returns the typed transfers."""
    work = work or run_folder(spark, "intake")
    slogs.run_transfer_intake(spark, folder, work)
    return slogs.read_transfer_intake(spark, work)


def amounts_dead_letter_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Route amount records to clean and dead-letter logs; returns each record's route."""
    from tallystream.operators.routing import failing_key_suffix
    from tallystream.plans.logs import FAILING_KEY_SUFFIX
    work = work or run_folder(spark, "amount-routes")
    slogs.run_amount_routing(spark, folder, work, failing_key_suffix(FAILING_KEY_SUFFIX))
    return slogs.read_amount_routes(spark, work)


def topic_monitor_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Count records per topic since a saved reset; returns the counters."""
    work = work or run_folder(spark, "topic-monitor")
    slogs.save_resets(spark, folder, work, RESET_AT)
    slogs.run_topic_monitor(spark, folder, work)
    return slogs.read_topic_monitor(spark, work).select("topic", "records", "total")


def order_enrichment_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Enrich the order stream; returns the enriched orders."""
    work = work or run_folder(spark, "enrichment")
    stables.run_order_enrichment(spark, folder, work)
    return stables.read_order_enrichment(spark, work)


def region_views_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Windowed region view counts with a grace period; returns the counts."""
    work = work or run_folder(spark, "region-views")
    stables.run_region_views(spark, folder, work)
    return stables.read_region_counts(spark, work)


def region_count_updates(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """The keyed changelog of window count updates the region job emits."""
    work = work or run_folder(spark, "region-views")
    stables.run_region_views(spark, folder, work)
    return stables.read_region_updates(spark, work)


def music_charts_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Play counts and the three charts kept up to date from the play stream."""
    work = work or run_folder(spark, "charts")
    stables.run_music_charts(spark, folder, work)
    return stables.read_music_charts(spark, work)


def gated_ledger_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Streaming funds-checked ledger with retries; returns the final balances."""
    from tallystream.operators.ledger import opening_balances
    from tallystream.sources.tables import read_table
    work = work or run_folder(spark, "gated-ledger")
    sledger.run_gated_ledger(spark, folder, work, opening_balances(read_table(spark, folder, "accounts")))
    return sledger.read_gated_ledger(spark, work).select("account", to_double("balance").alias("balance"))


def continuous_settlement_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Settle the transfer stream day by day; returns what became of every transfer."""
    from tallystream.operators.ledger import opening_balances
    from tallystream.sources.tables import read_table
    work = work or run_folder(spark, "daily-settlement")
    ssettlement.run_daily_settlement(spark, folder, work, opening_balances(read_table(spark, folder, "accounts")))
    return ssettlement.read_outcomes(spark, work)


def debit_check_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Check the debits of the transfer stream against each sender's kept balance, credits
    not counted; returns every debit with its decision."""
    from tallystream.operators.ledger import opening_balances
    from tallystream.sources.tables import read_table
    work = work or run_folder(spark, "debit-checks")
    debits.run_debit_checks(spark, folder, work, opening_balances(read_table(spark, folder, "accounts")))
    return debits.read_debit_checks(spark, work).withColumn("balance_after", to_double("balance_after"))


def transfer_requests_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Complete the stream of bare payment requests into transfers; returns the transfer log."""
    work = work or run_folder(spark, "requests")
    slogs.run_transfer_requests(spark, folder, work)
    return slogs.read_transfer_requests(spark, work)


def region_audience_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Users, active users and views per region, where users take their views along."""
    work = work or run_folder(spark, "audience")
    audience.run_region_audience(spark, folder, work)
    return audience.read_region_audience(spark, work)


def view_sessions_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Group the stream of page views into visits; returns one row per visit."""
    work = work or run_folder(spark, "visits")
    visits.run_view_sessions(spark, folder, work)
    return visits.read_view_sessions(spark, work)
