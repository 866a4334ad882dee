"""Registry of built-in queries by topic. Each takes a SparkSession and the raw table locations."""

from __future__ import annotations

from lapsebook.accounting import journal, refunds
from lapsebook.backtests import accuracy, curve_shape, cycle_lengths, history
from lapsebook.feeds import history as label_history
from lapsebook.feeds import monitoring
from lapsebook.jobs import trials
from lapsebook.learning import estimators, forecast, patterns, renewals
from lapsebook.plans import queries as models
from lapsebook.plans import workings
from lapsebook.quality import profile, reconciliation, warning_signs
from lapsebook.quality import queries as checks
from lapsebook.reports import approximate, dashboard, finance, students, subscriptions
from lapsebook.sources import adhoc, csv_files

QUERIES_BY_TOPIC = {
    "Sources": (
        csv_files.load_seed_csv,
        adhoc.adhoc_sql,
        adhoc.source_records,
    ),
    "Models": (
        models.stg_payments,
        models.stg_lessons,
        models.stg_students,
        models.int_payment_cycles,
        models.int_lesson_cycles,
        models.int_cycle_daily_progress,
        models.int_segment_burn_curves,
        models.burn_curves_lookback,
        models.breakage_estimates,
        models.mart_breakage_daily,
        models.current_breakage,
    ),
    "The calculation step by step": (
        workings.cycle_bounds,
        workings.closed_flag,
        workings.cycle_number,
        workings.previous_cycle_end,
        workings.cycle_day_spine,
        workings.surrogate_key,
        workings.hours_to_date,
        workings.attach_price,
        workings.closed_pct_booked,
        workings.final_day_curve,
        workings.attach_curve_today,
        workings.attach_curve_final,
        workings.linear_estimate,
        workings.segment_estimate,
        workings.choose_method,
        workings.commission_revenue,
        workings.actual_breakage,
        workings.resolve_breakage,
        workings.attach_students,
        workings.current_snapshot_flag,
    ),
    "Jobs": (
        trials.daily_refresh,
        trials.production_refresh,
        trials.breakage_backfill,
        trials.breakage_cycle_length,
        trials.publish_views,
        trials.publish_layers,
        trials.data_dictionary,
        trials.resume_stopped_refresh,
        trials.gated_build,
        trials.csv_to_mart,
        trials.quarantined_build,
        trials.incremental_mart_refresh,
        trials.incremental_burn_curves,
        trials.backfill_date_range,
    ),
    "Accounting": (
        refunds.refund_adjusted_breakage,
        journal.revenue_journal,
    ),
    "Reports": (
        dashboard.current_totals,
        dashboard.breakage_by_dimension,
        dashboard.closing_forecast,
        dashboard.expiring_watchlist,
        finance.monthly_revenue,
        finance.deferred_revenue_rollforward,
        finance.breakage_bridge,
        finance.daily_open_balance,
        students.breakage_by_profile,
        students.breakage_concentration,
        students.cohort_breakage,
        subscriptions.renewal_by_usage,
        subscriptions.renewal_timing_profile,
        subscriptions.subscription_spells,
        subscriptions.reanchored_cycles,
        approximate.approx_active_students,
        approximate.approx_breakage_quantiles,
        approximate.heavy_booking_accounts,
        approximate.sampled_burn_curves,
    ),
    "Backtests": (
        accuracy.estimator_backtest,
        accuracy.walk_forward_backtest,
        accuracy.min_history_sweep,
        accuracy.segmentation_backtest,
        history.as_reported_history,
        history.breakage_restatement,
        curve_shape.burn_curve_drift,
        curve_shape.burn_curve_spread,
        cycle_lengths.cycle_length_sweep,
        cycle_lengths.grace_period_sweep,
    ),
    "Statistical models": (
        estimators.learned_breakage_estimate,
        estimators.breakage_intervals,
        renewals.renewal_propensity,
        renewals.expected_lifetime_breakage,
        patterns.breakage_drivers,
        patterns.burn_shape_clusters,
        patterns.breakage_rate_uncertainty,
        forecast.future_revenue_forecast,
    ),
}

QUERIES = {
    query.__name__: query for topic in QUERIES_BY_TOPIC.values() for query in topic
}
