"""Time-series analysis of experiments: date gaps, overlaps, exposure imbalance, leader changes and early stopping.

Window functions here run on one row per variant and day, so the size of a window partition is bounded by
the number of variants times the number of calendar days, regardless of the observation count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from variantry.functions.numbers import round_half_even
from variantry.operators.statistics.samples import (
    Samples,
    best_by,
    compute_daily_sums,
    compute_moments,
)
from variantry.operators.statistics.two_sample import with_welch
from variantry.scaling.hot_keys import join_lookup
from variantry.scaling.scratch import materialize

# Significance levels for five equally spaced interim looks, using O'Brien-Fleming alpha spending (alpha = 0.05).
INTERIM_ALPHA_LEVELS = (0.0000011, 0.00079, 0.00736, 0.02203, 0.04225)

_EXPERIMENT_WINDOW = "OVER (PARTITION BY experiment_id)"
_BLOCK_DAYS = 64


def find_date_gaps(observations: DataFrame) -> DataFrame:
    """Return each contiguous range of dates within an experiment's period for which a variant has no rows."""
    variant_days = (
        observations.select("experiment_id", "user_group", "obs_date")
        .dropna()
        .distinct()
    )
    with_bounds = variant_days.selectExpr(
        "*",
        f"min(obs_date) {_EXPERIMENT_WINDOW} AS first_day",
        f"max(obs_date) {_EXPERIMENT_WINDOW} AS last_day",
    )
    variant_window = Window.partitionBy("experiment_id", "user_group").orderBy(
        "obs_date"
    )
    with_adjacent_dates = with_bounds.withColumns(
        {
            "previous": F.lag("obs_date").over(variant_window),
            "next": F.lead("obs_date").over(variant_window),
        }
    )
    candidate_gaps = with_adjacent_dates.selectExpr(
        "experiment_id",
        "user_group",
        """stack(2,
        nvl(previous + 1, first_day), obs_date - 1, IF(previous IS NULL, 'late_start', 'inner'),
        obs_date + 1, IF(next IS NULL, last_day, NULL), 'early_stop'
    ) AS (gap_start, gap_end, kind)""",
    )
    return candidate_gaps.filter("gap_start <= gap_end").selectExpr(
        "* EXCEPT (kind)", "datediff(gap_end, gap_start) + 1L AS n_days", "kind"
    )


def audit_exposure_imbalance(samples: Samples) -> DataFrame:
    """For experiments with unequal sample sizes, compare winners by total, by mean and on days all variants share."""
    ranked = compute_daily_sums(samples).selectExpr(
        "*",
        "dense_rank() OVER (PARTITION BY experiment_id ORDER BY user_group) AS variant_no",
    )
    variant_days = ranked.selectExpr(
        "*",
        f"max(variant_no) {_EXPERIMENT_WINDOW} = count(obs_date) OVER (PARTITION BY experiment_id, obs_date) AS shared",
    )
    variants = variant_days.groupBy("experiment_id", "user_group").agg(
        F.sum("n_values").alias("n_values"),
        F.sum("value_sum").alias("value_sum"),
        F.count_if("shared").alias("n_shared_days"),
        F.expr("sum(value_sum) FILTER (WHERE shared) AS shared_sum"),
    )
    experiments = variants.groupBy("experiment_id").agg(
        F.min("n_values").alias("min_rows"),
        F.max("n_values").alias("max_rows"),
        best_by("value_sum").alias("winner_by_total"),
        best_by("value_sum / n_values").alias("winner_by_mean"),
        F.max("n_shared_days").alias("n_shared_days"),
        best_by("shared_sum").alias("winner_on_shared_days"),
    )
    winners_differ = "(winner_by_mean != winner_by_total OR winner_on_shared_days != winner_by_total) IS TRUE"
    return experiments.filter("min_rows < max_rows").selectExpr(
        "*", f"{winners_differ} AS winner_in_doubt"
    )


def compute_daily_leaders(samples: Samples) -> DataFrame:
    """Return the variant with the highest running total for each experiment and day with data."""
    daily_sums = _with_day_numbers(
        compute_daily_sums(samples).filter("obs_date IS NOT NULL")
    )
    window = "OVER (PARTITION BY experiment_id, user_group ORDER BY day_no)"
    running_totals = daily_sums.selectExpr(
        "*",
        f"sum(value_sum) {window} AS total",
        f"nvl(lead(day_no) {window} - 1, n_days) AS stands_until",
    )
    # Forward-fill each variant's running total so that it is also ranked on days when it has no data.
    forward_filled = running_totals.selectExpr(
        "*", "explode(sequence(day_no, stands_until)) AS on_day"
    )
    ranked = forward_filled.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY experiment_id, on_day ORDER BY total DESC, user_group) AS place",
    )
    daily_leaders = ranked.groupBy("experiment_id", "on_day").agg(
        F.max("obs_date").alias("obs_date"),
        F.min_by("user_group", "place").alias("leader"),
        F.max("total").alias("leader_total"),
        F.expr("max(total) - max(total) FILTER (WHERE place = 2) AS lead_margin"),
    )
    leader_changed = "(leader != lag(leader) OVER (PARTITION BY experiment_id ORDER BY on_day)) IS TRUE"
    return daily_leaders.selectExpr(
        "* EXCEPT (on_day)", f"{leader_changed} AS leader_changed"
    )


def run_interim_analyses(
    samples: Samples, alpha_levels: tuple[float, ...] = INTERIM_ALPHA_LEVELS
) -> DataFrame:
    """Run Welch's t-test on two-variant experiments at equally spaced looks, through the first significant one."""
    n_looks = len(alpha_levels)
    dated_rows = samples.rows.filter("obs_date IS NOT NULL").select(
        "experiment_id", "user_group", "obs_date", "value"
    )
    calendars = (
        _with_day_numbers(dated_rows.drop("value").distinct())
        .groupBy("experiment_id", "n_days")
        .agg(
            F.count_distinct("user_group").alias("n_variants"),
            F.array(
                *(
                    F.expr(
                        f"min(obs_date) FILTER (WHERE day_no * {n_looks} >= {look_no} * n_days)"
                    )
                    for look_no in range(1, n_looks + 1)
                )
            ).alias("look_dates"),
        )
    )
    schedules = calendars.filter(f"n_variants = 2 AND n_days >= {n_looks}").select(
        "experiment_id", "look_dates"
    )

    look_key = ["experiment_id", "position", "look_date"]
    look_rows = join_lookup(dated_rows, schedules, ["experiment_id"]).selectExpr(
        *dated_rows.columns, "posexplode(look_dates) AS (position, look_date)"
    )
    moments = compute_moments(
        Samples(look_rows.filter("obs_date <= look_date"), "value", look_key)
    )
    variant_stats = "struct(n_values, value_mean, value_variance)"
    pairs = moments.groupBy(*look_key).agg(
        F.sum("n_values").alias("n_values"),
        F.expr(f"min_by({variant_stats}, user_group) AS a"),
        F.expr(
            f"CASE WHEN count(*) = 2 THEN max_by({variant_stats}, user_group) END AS b"
        ),
    )
    alpha_sql = f"array({', '.join(f'{alpha!r}D' for alpha in alpha_levels)})[position]"
    test_results = with_welch(pairs).withColumns(
        {
            "p_value": round_half_even("welch.p", 6),
            "stops": F.expr(f"(welch.p < {alpha_sql}) IS TRUE"),
        }
    )
    with_cutoff = test_results.selectExpr(
        "*",
        f"min(IF(stops, position, {n_looks})) {_EXPERIMENT_WINDOW} AS last_position",
    )
    return with_cutoff.filter("position <= last_position").selectExpr(
        "experiment_id",
        "position + 1L AS look_no",
        "look_date",
        "n_values",
        "p_value",
        "stops",
    )


def compute_partner_overlaps(observations: DataFrame) -> DataFrame:
    """Compute how much each experiment overlaps in time with other experiments of the same partner.

    A sweep-line algorithm avoids a pairwise self-join. It computes each partner's cumulative start and end counts
    at every date where they change, then aggregates the change points within each distinct period.
    """
    periods = (
        observations.dropna(subset=["partner", "obs_date"])
        .groupBy("partner", "experiment_id")
        .agg(F.min("obs_date").alias("first_day"), F.max("obs_date").alias("last_day"))
    )
    periods = materialize(periods, "periods")
    period_key = ["partner", "first_day", "last_day"]
    blocks_sql = f"explode(sequence({_block_index_sql('first_day')}, {_block_index_sql('last_day')})) AS block"
    period_blocks = periods.select(period_key).distinct().selectExpr("*", blocks_sql)
    changes = join_lookup(
        period_blocks, _build_calendar_blocks(periods), ["partner", "block"]
    ).selectExpr(
        *period_key,
        "inline(filter(changes, change -> change.day BETWEEN first_day AND last_day))",
    )
    overlap_stats = changes.groupBy(period_key).agg(
        F.expr("max(n_started) - min(n_ended) - 1 AS n_overlapping"),
        F.expr("sum(IF(n_started - n_ended = 1, n_days, 0)) AS n_days_alone"),
        F.expr("max(n_started - n_ended) AS peak_running"),
        F.expr("min(struct(n_ended - n_started, day)).day AS peak_day"),
    )
    return join_lookup(periods, overlap_stats, period_key)


def _build_calendar_blocks(periods: DataFrame) -> DataFrame:
    """Collect ``changes`` per partner and date block: cumulative start and end counts, and days to the next change."""
    events = periods.selectExpr(
        "partner",
        "stack(2, first_day, 1, 0, last_day + 1, 0, 1) AS (day, starts, ends)",
    )
    partner_window = "OVER (PARTITION BY partner ORDER BY day)"
    daily_counts = events.groupBy("partner", "day").agg(
        F.sum("starts").alias("starts"), F.sum("ends").alias("ends")
    )
    changes = daily_counts.selectExpr(
        "partner",
        "day",
        f"sum(starts) {partner_window} AS n_started",
        f"sum(ends) {partner_window} AS n_ended",
        f"datediff(lead(day) {partner_window}, day) AS n_days",
    )
    return changes.groupBy(
        "partner", F.expr(f"{_block_index_sql('day')} AS block")
    ).agg(
        F.collect_list(F.struct("day", "n_started", "n_ended", "n_days")).alias(
            "changes"
        )
    )


def _block_index_sql(date_column: str) -> str:
    return f"floor(unix_date({date_column}) / {_BLOCK_DAYS})"


def _with_day_numbers(df: DataFrame) -> DataFrame:
    """Number the distinct dates of each experiment from 1 (``day_no``) and count them (``n_days``)."""
    ranked = df.selectExpr(
        "*",
        "dense_rank() OVER (PARTITION BY experiment_id ORDER BY obs_date) AS day_no",
    )
    return ranked.selectExpr("*", f"max(day_no) {_EXPERIMENT_WINDOW} AS n_days")
