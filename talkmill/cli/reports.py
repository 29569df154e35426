"""Commands for querying and reporting on the exports, the log and the daily tables."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame

from talkmill.analysis import conversations, health, intents, predictions, users
from talkmill.audits import exports as export_audits
from talkmill.audits import log as log_audits
from talkmill.cli.invocation import EXPORTS, RUN_DATE, Commands, Invocation, option
from talkmill.learning import topics, training
from talkmill.plans import dashboard
from talkmill.plans.log_batch import pending_rows
from talkmill.plans.log_sql import query_log
from talkmill.plans.workbook_load import read_latest_cell_quality
from talkmill.sketches import distributions

COMMANDS = Commands()

REPORTS: dict[str, Callable[[Invocation], DataFrame]] = {
    # Daily table reports.
    "chat-stats": lambda ctx: ctx.chat_stats.read().orderBy("log_date"),
    "fallback-stats": lambda ctx: ctx.fallback_stats.read().orderBy(
        "log_date", "intent_group"
    ),
    "messages-per-day": lambda ctx: dashboard.messages_per_day(ctx.chat_stats.read()),
    "top-intents": lambda ctx: dashboard.top_intents(ctx.fallback_stats.read()),
    "intent-share": lambda ctx: dashboard.intent_share(ctx.fallback_stats.read()),
    "intent-history": lambda ctx: dashboard.intent_history(ctx.fallback_stats.read()),
    "intent-lifespans": lambda ctx: dashboard.intent_lifespans(
        ctx.fallback_stats.read()
    ),
    "fallback-percentages": lambda ctx: dashboard.fallback_percentages(
        ctx.fallback_stats.read()
    ),
    "top-intents-per-day": lambda ctx: intents.top_intents_per_day(
        ctx.fallback_stats.read()
    ),
    "forecast": lambda ctx: intents.forecast_queries(
        ctx.fallback_stats.read(), ctx.run_date
    ),
    "intent-drift": lambda ctx: health.intent_mix_drift(ctx.fallback_stats.read()),
    "users-by-period": lambda ctx: users.users_by_period(
        ctx.chat_stats.read(), ctx.chat_stats.members()
    ),
    # Log reports.
    "row-count": lambda ctx: log_audits.row_count(ctx.log),
    "preview": lambda ctx: log_audits.preview(ctx.log),
    "rejected-rows": lambda ctx: log_audits.rejected_rows(ctx.log),
    "sender-spellings": lambda ctx: log_audits.sender_spellings(ctx.log),
    "reconciliation": lambda ctx: log_audits.reconcile(
        ctx.log_history, ctx.chat_stats.read(), ctx.fallback_stats.read()
    ),
    "miss-rates": lambda ctx: intents.daily_miss_rates(ctx.log),
    "miss-incidents": lambda ctx: health.miss_rate_incidents(ctx.log),
    "missed-messages": lambda ctx: intents.top_missed_messages(ctx.log),
    "missed-topics": lambda ctx: topics.describe_topics(topics.assign_topics(ctx.log)),
    "confusable-intents": lambda ctx: intents.confusable_intent_groups(ctx.log),
    "confidence-quantiles": lambda ctx: distributions.estimate_confidence_quantiles(
        ctx.log
    ),
    "heavy-senders": lambda ctx: distributions.find_heavy_senders(ctx.log),
    "active-users": lambda ctx: users.rolling_active_users(ctx.log),
    "retention": lambda ctx: users.weekly_retention(ctx.log),
    "traffic": lambda ctx: users.traffic_by_channel_and_hour(ctx.log),
    "repeat-contacts": lambda ctx: health.repeat_contacts(ctx.log, ctx.run_date),
    "sessions": lambda ctx: conversations.daily_session_outcomes(ctx.log),
    "transitions": lambda ctx: conversations.intent_transitions(ctx.log),
    "miss-reach": lambda ctx: conversations.miss_reach_probability(ctx.log),
    "miss-streaks": lambda ctx: conversations.miss_streaks(ctx.log),
    "rephrased-misses": lambda ctx: conversations.rephrased_misses(ctx.log),
    # Export reports.
    "time-quality": lambda ctx: export_audits.time_quality(ctx.chats, ctx.predictions),
    "repeated-ids": lambda ctx: export_audits.repeated_ids(ctx.chats, ctx.predictions),
    "join-coverage": lambda ctx: export_audits.join_coverage(
        ctx.chats, ctx.predictions
    ),
    "pending-rows": lambda ctx: pending_rows(
        ctx.chats, ctx.predictions, ctx.log_history, ctx.cutoff
    ),
    "lost-to-cutoff": lambda ctx: export_audits.find_predictions_lost_to_cutoff(
        ctx.predictions, ctx.log_history, ctx.cutoff
    ),
    "low-confidence": lambda ctx: predictions.low_confidence_by_intent(ctx.predictions),
    "threshold-sweep": lambda ctx: predictions.threshold_sweep(ctx.predictions),
    "rescored-intents": lambda ctx: predictions.rescored_intent_changes(
        ctx.predictions, ctx.log
    ),
    "latency": lambda ctx: predictions.prediction_latency(ctx.chats, ctx.predictions),
    # Run history reports.
    "runs": lambda ctx: log_audits.get_latest_runs(ctx.store.history.read()),
    "unreadable-values": lambda ctx: read_latest_cell_quality(ctx.store.history),
}


@COMMANDS.declare(
    option("name", choices=list(REPORTS), metavar="NAME", help="one of %(choices)s"),
    RUN_DATE,
    *EXPORTS,
)
def report(ctx: Invocation):
    """Run a dashboard query, audit or analysis by name."""
    return REPORTS[ctx.args.name](ctx)


@COMMANDS.declare(
    option(
        "statement", help="SQL in which {log} is the log, and :day the value of --day"
    ),
    option("--day", type=date.fromisoformat),
)
def sql(ctx: Invocation):
    """Run a SQL query against the log."""
    return query_log(ctx.log_by_day, ctx.args.statement, day=ctx.args.day)


@COMMANDS.declare(
    option("model", choices=list(training.MODELS)),
    option("--held-out-days", type=int, default=training.HELD_OUT_DAYS),
    RUN_DATE,
)
def train(ctx: Invocation):
    """Train and save a model, and report its metrics on a holdout set of the most recent days."""
    holdout_start = ctx.run_date - timedelta(days=ctx.args.held_out_days)
    _, metrics = training.train_and_evaluate(
        ctx.args.model, ctx.log, holdout_start, ctx.warehouse
    )
    return metrics
