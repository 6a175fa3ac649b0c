"""Absorption probabilities for a Markov chain defined by transition counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.operators.skew import salted_join
from depotflow.sources.scratch import materialize

_TOLERANCE = 1e-12


def absorption_probabilities(transitions: DataFrame, max_passes: int = 48) -> DataFrame:
    """Compute the probability that a random walk from each state is absorbed in the goal state.

    ``transitions`` has ``state, next_state, weight, to_goal``. A null ``next_state`` marks
    absorption, in the goal if ``to_goal`` and elsewhere otherwise. Every state must be able to
    reach an absorbing state. Returns ``state``, its total ``weight``, ``p_direct`` (the probability
    of reaching the goal in one step) and ``p_goal``.

    Uses repeated squaring: each pass self-joins the walks to double their length, until the
    unabsorbed probability mass is negligible. Raises if it does not converge in ``max_passes``.
    """
    transitions = materialize(transitions, "moves")
    has_next = F.col("next_state").isNotNull()
    goal_weight = F.sum(
        F.when(~has_next & F.col("to_goal"), F.col("weight")).otherwise(0)
    )
    states = transitions.groupBy("state").agg(
        F.sum("weight").alias("total"),
        (goal_weight / F.sum("weight")).alias("p_direct"),
    )
    # Drop walks absorbed outside the goal, so a null next state always means the goal.
    walks = salted_join(
        transitions.where(has_next | F.col("to_goal")), states, "state"
    ).select("state", "next_state", (F.col("weight") / F.col("total")).alias("p"))
    for _ in range(max_passes):
        walks = walks.groupBy("state", "next_state").agg(F.sum("p").alias("p"))
        walks = materialize(walks, "walks")
        if (walks.where(has_next).agg(F.sum("p")).first()[0] or 0) < _TOLERANCE:
            break
        unabsorbed = walks.where(has_next).toDF("state", "via", "p")
        joined = salted_join(unabsorbed, walks.toDF("via", "next_state", "q"), "via")
        extended = joined.select("state", "next_state", F.col("p") * F.col("q"))
        walks = walks.where(~has_next).union(extended)
    else:
        raise RuntimeError(f"Some walks have not ended after {max_passes} passes")
    return states.join(walks.where(~has_next), "state", "left").select(
        "state",
        F.col("total").alias("weight"),
        "p_direct",
        F.least(F.greatest("p", "p_direct"), F.lit(1.0)).alias("p_goal"),
    )
