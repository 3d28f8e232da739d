"""Registry of the queries and path-based jobs that can be run by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from forecourt.audits import queries as audit_queries
from forecourt.listings import queries as listing_queries
from forecourt.market import queries as market_queries
from forecourt.plans import (
    full_run,
    market,
    models,
    preparation,
    serving,
    signals,
    updates,
)
from forecourt.pricing import queries as pricing_queries
from forecourt.signals import queries as signal_queries
from forecourt.streaming import coverage, deliveries, feed
from forecourt.streaming import queries as stream_queries

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        listing_queries,
        market_queries,
        pricing_queries,
        signal_queries,
        audit_queries,
        stream_queries,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}

JOBS: dict[str, Callable[..., DataFrame]] = {
    "run": full_run.run_all,
    "check-deliveries": preparation.check_deliveries,
    "audit-records": preparation.audit_records,
    "ingest": preparation.ingest_files,
    "recover-refused": preparation.recover_refused_files,
    "summarise-raw": preparation.summarise_raw,
    "validate": preparation.validate,
    "clean": preparation.clean,
    "split": preparation.split,
    "market-tables": market.market_tables,
    "market-charts": market.market_charts,
    "market-extract": market.market_extract,
    "refresh-extract": market.refresh_extract,
    "list-extract-days": market.list_extract_days,
    "convert-raw-file": market.convert_raw_file,
    "price-by-medians": models.price_by_medians,
    "fit-ridge": models.fit_ridge,
    "select-ridge": models.select_ridge,
    "evaluate-baselines": models.evaluate_baselines,
    "select-model": models.select_model,
    "cross-validate": models.cross_validate,
    "fit-boosted": models.fit_boosted,
    "learn-descriptions": models.learn_descriptions,
    "predict-test": models.predict_test,
    "evaluate-model": models.evaluate_model,
    "calibrate-model": signals.calibrate_model,
    "calibrate-medians": signals.calibrate_medians,
    "label-new-ads": signals.label_new_ads,
    "label-test-ads": signals.label_test_ads,
    "analyse-opportunities": signals.analyse_opportunities,
    "export-opportunities": signals.export_opportunities,
    "publish-extracts": serving.publish_extracts,
    "price-ads": serving.price_ads,
    "retrain": serving.retrain_and_promote,
    "merge-updates": updates.merge_updates,
    "refresh-daily-summary": updates.refresh_daily_summary,
    "refresh-signals": updates.refresh_signals,
    "watch-deliveries": deliveries.watch_deliveries,
    "watch-updates": feed.clean_updates,
    "watch-market": feed.daily_market,
    "watch-feed-health": feed.feed_health,
    "watch-vins": feed.repeated_vins,
    "watch-opportunities": feed.opportunity_alerts,
    "watch-coverage": coverage.monitor_coverage,
}
