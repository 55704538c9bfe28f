"""Run one named job from the command line.

    python -m paysift <job> <data_dir> [--show N] [--output PATH]

Without ``--output`` the first rows are printed; with it the result is
written as Parquet (replacing PATH). ``python -m paysift --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from paysift.plans import dashboard, ingestion, model, nightly, rules, thresholds

JOBS = {
    "run_fraud_rules": rules.run_fraud_rules,
    "volume_guard": rules.volume_guard,
    "combined_alerts": rules.combined_alerts,
    "rule_zero_balance": rules.rule_zero_balance,
    "rule_zero_balance_all": rules.rule_zero_balance_all,
    "rule_zero_balance_both_sides": rules.rule_zero_balance_both_sides,
    "sender_step_velocity": rules.sender_step_velocity,
    "rule_velocity": rules.rule_velocity,
    "rule_velocity_all": rules.rule_velocity_all,
    "rolling_transfer_velocity": rules.rolling_transfer_velocity,
    "type_amount_stats": rules.type_amount_stats,
    "rule_three_sigma": rules.rule_three_sigma,
    "rule_three_sigma_all": rules.rule_three_sigma_all,
    "rule_three_sigma_global": rules.rule_three_sigma_global,
    "confusion_at_threshold": thresholds.confusion_at_threshold,
    "threshold_report": thresholds.threshold_report,
    "best_threshold": thresholds.best_threshold,
    "best_threshold_exhaustive": thresholds.best_threshold_exhaustive,
    "enrich_transactions": ingestion.enrich_transactions,
    "conform_transactions": ingestion.conform_transactions,
    "balance_mismatch_tolerant": ingestion.balance_mismatch_tolerant,
    "dedup_redelivered": ingestion.dedup_redelivered,
    "feed_page": ingestion.feed_page,
    "ingest_progress": ingestion.ingest_progress,
    "decode_feed_batches": ingestion.decode_feed_batches,
    "bad_feed_payloads": ingestion.bad_feed_payloads,
    "load_csv_transactions": ingestion.load_csv_transactions,
    "reject_csv_lines": ingestion.reject_csv_lines,
    "alert_precision_by_rule": rules.alert_precision_by_rule,
    "alert_changes": rules.alert_changes,
    "alert_cases": rules.alert_cases,
    "rule_mix_costs": rules.rule_mix_costs,
    "mule_networks": rules.mule_networks,
    "stolen_money_trail": rules.stolen_money_trail,
    "threshold_backtest": thresholds.threshold_backtest,
    "load_sources_and_alert": ingestion.load_sources_and_alert,
    "refresh_clean_transactions": ingestion.refresh_clean_transactions,
    "score_new_transactions": model.score_new_transactions,
    "risk_cutoff_costs": model.risk_cutoff_costs,
    "feature_drift": model.feature_drift,
    "fraud_classifier": model.fraud_classifier,
    "type_values": model.type_values,
    "one_hot_type": model.one_hot_type,
    "feature_moments": model.feature_moments,
    "standardized_features": model.standardized_features,
    "isolation_forest_fit": model.isolation_forest_fit,
    "decision_scores": model.decision_scores,
    "score_transactions": model.score_transactions,
    "risk_histogram": dashboard.risk_histogram,
    "risk_histogram_by_type": dashboard.risk_histogram_by_type,
    "fraud_watchlist": dashboard.fraud_watchlist,
    "account_watchlist": dashboard.account_watchlist,
    "risk_quantiles_approx": dashboard.risk_quantiles_approx,
    "export_scores_csv": dashboard.export_scores_csv,
    "export_dashboard_csv": dashboard.export_dashboard_csv,
    "nightly_fraud_reports": nightly.nightly_fraud_reports,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m paysift", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", choices=sorted(JOBS))
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--output", help="write the result here as Parquet instead of printing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:32} {doc[0] if doc else ''}")
        return 0
    if not args.job or not args.data_dir:
        parser.error("a job and a data folder are required")
    spark = SparkSession.builder.appName(f"paysift-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
