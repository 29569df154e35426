"""Hitting probabilities: how likely a Markov chain is to reach a target before terminating."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, try_divide, when

from talkmill.runtime import materialize

# Number of steps run in one job before materializing the result and checking convergence.
_STEPS_PER_JOB = 6

_logger = logging.getLogger(__name__)


def compute_hitting_probabilities(
    transitions: DataFrame, targets: Sequence[str], *, tolerance: float = 1e-11
) -> DataFrame:
    """Return, per ``state``, the ``probability`` of reaching any of `targets` before terminating.

    `transitions` has one row per ``state`` and ``next_state``, with the transition probability in
    ``share``. A null next state terminates the chain, and every state must lead to termination or
    a target. `transitions` is read several times.

    Each step joins the transitions with one row per state, holding its probabilities of having hit
    a target and of still being active. Active chains are extrapolated using the hit rate of those
    that ended most recently. Iteration continues until the error bound is below `tolerance` for
    every state. A state that can't reach a target gets exactly zero.
    """
    is_target, next_is_target = (
        col(name).isin(list(targets)) for name in ("state", "next_state")
    )
    # Self-loops only delay the outcome, so drop them and renormalize the other transitions.
    outgoing = transitions.filter(~is_target & expr("NOT state <=> next_state"))
    share = try_divide("share", F.sum("share").over(Window.partitionBy("state")))
    outgoing = materialize(outgoing.select("state", "next_state", share.alias("share")))

    def aggregate_by_state(df: DataFrame) -> DataFrame:
        hit_prob = when(next_is_target, 1.0).otherwise(col("next_hit"))
        sums = df.groupBy("state").agg(
            F.sum(col("share") * hit_prob).alias("hit"),
            F.sum(col("share") * col("next_under_way")).alias("under_way"),
        )
        return sums.fillna(0.0)

    initial_cols = {
        "next_hit": lit(0.0),
        "next_under_way": (~next_is_target).cast("double"),
    }
    probs = aggregate_by_state(outgoing.withColumns(initial_cols))
    num_jobs = 0
    error = 1.0
    while error >= tolerance:
        previous_probs = probs
        for _ in range(_STEPS_PER_JOB):
            next_state_probs = probs.toDF("next_state", "next_hit", "next_under_way")
            probs = aggregate_by_state(
                outgoing.join(next_state_probs, "next_state", "left")
            )
        probs, num_jobs = materialize(probs), num_jobs + 1
        hit_rate, error = _estimate_hit_rate_and_error(previous_probs, probs, num_jobs)
    _logger.info(
        "the chain converged to %.1e in %d steps", error, 1 + num_jobs * _STEPS_PER_JOB
    )

    estimate = least(col("hit") + hit_rate * col("under_way"), lit(1.0))
    probability = when(is_target, 1.0).when(col("hit") > 0, estimate).otherwise(0.0)
    states = transitions.select("state").distinct().join(probs, "state", "left")
    return states.select("state", probability.alias("probability"))


def _estimate_hit_rate_and_error(
    previous: DataFrame, current: DataFrame, num_jobs: int
) -> tuple[float, float]:
    """Return the hit rate of chains that ended in the last job, and the extrapolation error bound.

    The total change to an estimate over all later jobs is bounded by this job's change times the
    expected chain length, measured in jobs.
    """
    joined = current.join(previous.toDF("state", "was_hit", "was_under_way"), "state")
    hit_mass = expr("hit - was_hit")
    ended_mass = expr("was_under_way - under_way")
    totals = joined.agg(F.sum(hit_mass), F.sum(ended_mass), F.max("under_way")).fillna(
        0.0
    )
    total_hit, total_ended, max_active = totals.first()
    hit_rate = total_hit / total_ended if total_ended > 0 else 0.0
    if max_active > 1 - 1e-12:
        if total_ended <= 0:
            raise ValueError("some states lead neither to a target nor to a stop")
        return hit_rate, 1.0
    zero_hit_error = when(col("hit") == 0, hit_rate * col("under_way"))
    max_delta = joined.agg(
        F.max(greatest(F.abs(hit_mass - hit_rate * ended_mass), zero_hit_error))
    ).first()[0]
    return hit_rate, min(
        max_active, (max_delta or 0.0) * (1 + num_jobs / (1 - max_active))
    )
