"""Predict the next grid cell that a moving user enters.

The model is a frequency table: how often each step (a cell offset of any length) was taken in each context. Contexts
range from user-specific (user, current cell, previous step) to purely geometric (heading and position within any
cell). A prediction sums the step frequencies of all matching contexts, so user history dominates where it exists,
with street layout or momentum as the fallback. A return to the previous cell is encoded as a single step regardless
of distance, so the model learns that a GPS receiver tends to return after a position jump.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waymark.functions.geo import unpack_cell
from waymark.models.training import is_held_out
from waymark.operators.reachability import compute_cell_runs
from waymark.runtime import materialize, prepare_for_skew_join

# Maps the feature columns of each context to its weight.
_CONTEXT_WEIGHTS = {
    ("user_id", "cell", "came_by"): 2.0,
    ("user_id", "cell", "heading_for"): 2.0,
    ("cell", "ninth", "heading_for"): 2.0,
    ("cell", "came_by"): 1.0,
    ("came_by", "heading_for"): 1.0,
    ("ninth", "heading_for", "stride"): 1.0,
    ("stride",): 1.0,
}
# Smoothing term added to a context's total count to down-weight rare contexts.
_DAMPING = 2
# Sentinel for "return to the previous cell". Every move changes cell, so a real step is never 0.
_BACK = 0
# Number of top-scoring candidate steps taken from each context. Candidates are then scored across all contexts.
_MAX_CANDIDATES = 3


def predict_next_cell(points: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Fit on the training moves and predict the held-out moves. ``id`` identifies a move's first fix."""
    moves = materialize(extract_move_features(points, cells_per_degree))
    model = materialize(fit_step_model(moves.where(~is_held_out("date_time"))))
    predictions = predict_steps(model, moves.where(is_held_out("date_time")))
    return predictions.select(
        "id",
        *unpack_cell("next_cell", "actual"),
        *unpack_cell("predicted_cell", "predicted"),
    )


def extract_move_features(points: DataFrame, cells_per_degree: int) -> DataFrame:
    """Return one row per move, with context features derived only from its first fix and the preceding fix."""
    cell_pos, velocity, time_to_edge = {}, {}, {}
    for axis in ("lat", "lon"):
        cell_pos[axis] = F.pmod(F.col(axis) * cells_per_degree, F.lit(1.0))
        velocity[axis] = F.col(axis) - F.col(f"prev_{axis}")
        dist_to_edge = F.when(velocity[axis] > 0, 1 - cell_pos[axis]).otherwise(
            cell_pos[axis]
        )
        time_to_edge[axis] = F.coalesce(
            F.try_divide(dist_to_edge, F.abs(velocity[axis])), F.lit(float("inf"))
        )
    exit_side = F.when(
        time_to_edge["lat"] < time_to_edge["lon"], 2 * F.signum(velocity["lat"])
    )
    moves = compute_cell_runs(points, cells_per_degree).rows.where("next_moved_in")
    prev_step = F.when(F.col("moved_in"), F.col("cell") - F.col("prev_cell")).otherwise(
        0
    )
    prev_step_length = F.greatest(
        *(F.abs(offset) for offset in unpack_cell(prev_step + 2**31))
    )
    return moves.select(
        "id",
        "user_id",
        "date_time",
        "cell",
        "next_cell",
        prev_step.alias("came_by"),
        F.ceil(F.log2(prev_step_length + 1)).alias("stride"),
        F.when(F.col("moved_in"), exit_side.otherwise(F.signum(velocity["lon"])))
        .otherwise(0)
        .alias("heading_for"),
        (3 * F.floor(3 * cell_pos["lat"]) + F.floor(3 * cell_pos["lon"])).alias(
            "ninth"
        ),
    )


def fit_step_model(moves: DataFrame) -> DataFrame:
    """Compute a ``count`` and ``score`` per ``context`` and ``step``. A step is the difference of two packed cells."""
    step = F.col("next_cell") - F.col("cell")
    steps = moves.withColumn(
        "step", F.when(step == -F.col("came_by"), _BACK).otherwise(step)
    )
    counts = _explode_contexts(steps).groupBy("context", "weight", "step").count()
    context_total = F.sum("count").over(Window.partitionBy("context"))
    # Use integer scores so that sums do not depend on row order and tie-breaking is deterministic.
    score = F.floor(1e6 * F.col("weight") * F.col("count") / (context_total + _DAMPING))
    return counts.select("context", "step", "count", score.alias("score"))


def predict_steps(model: DataFrame, moves: DataFrame) -> DataFrame:
    """Add ``predicted_cell``, defaulting to the adjacent cell to the east when the model gives no usable step."""
    rank = F.row_number().over(
        Window.partitionBy("context").orderBy(F.desc("score"), "step")
    )
    top_steps = model.withColumn("place", rank).where(F.col("place") <= _MAX_CANDIDATES)
    contexts = _explode_contexts(moves).select("id", "context")
    candidates = (
        contexts.join(prepare_for_skew_join(top_steps), "context")
        .select("id", "step")
        .distinct()
    )
    scores = candidates.join(contexts, "id").join(
        prepare_for_skew_join(model), ["context", "step"]
    )
    totals = scores.groupBy("id", "step").agg(F.sum("score").alias("score"))
    best_steps = totals.groupBy("id").agg(
        F.max(F.struct("score", "step"))["step"].alias("step")
    )
    decoded_step = F.when(F.col("step") == _BACK, -F.col("came_by")).otherwise(
        F.col("step")
    )
    step = F.coalesce(F.nullifzero(decoded_step), F.lit(1))
    return moves.join(best_steps, "id", "left").withColumn(
        "predicted_cell", F.col("cell") + step
    )


def _explode_contexts(moves: DataFrame) -> DataFrame:
    contexts = [
        F.struct(
            F.xxhash64(F.lit(index), *columns).alias("context"),
            F.lit(weight).alias("weight"),
        )
        for index, (columns, weight) in enumerate(_CONTEXT_WEIGHTS.items())
    ]
    return moves.select("*", F.inline(F.array(*contexts)))
