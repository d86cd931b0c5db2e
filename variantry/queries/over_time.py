"""Time-series audits of experiments."""

from pyspark.sql import DataFrame, SparkSession

from variantry.operators import timelines
from variantry.operators.statistics import paired
from variantry.queries.common import SAMPLES_SQL, observations, load_revenue_samples

CALENDAR_GAPS_SQL = """
    WITH days AS (
        SELECT DISTINCT experiment_id, user_group, obs_date FROM variant_days
        WHERE user_group IS NOT NULL AND obs_date IS NOT NULL),
    periods AS (SELECT experiment_id, min(obs_date) AS first_day, max(obs_date) AS last_day FROM days GROUP BY 1),
    due AS (
        SELECT *, first_day + unnest(range(last_day - first_day + 1))::INT AS obs_date
        FROM (SELECT DISTINCT experiment_id, user_group FROM days) JOIN periods USING (experiment_id)),
    missed AS (
        SELECT *, obs_date - (row_number() OVER (PARTITION BY experiment_id, user_group ORDER BY obs_date))::INT AS run
        FROM due ANTI JOIN days USING (experiment_id, user_group, obs_date))
    SELECT experiment_id, user_group, min(obs_date) AS gap_start, max(obs_date) AS gap_end, count(*) AS n_days,
           CASE WHEN gap_start = first_day THEN 'late_start' WHEN gap_end = last_day THEN 'early_stop'
                ELSE 'inner' END AS kind
    FROM missed GROUP BY experiment_id, user_group, run, first_day, last_day"""


def calendar_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find date ranges within an experiment's period where a variant has no data.

    The period spans the earliest to the latest date across all variants. Returns one row per gap, with inclusive
    bounds. ``kind`` is 'late_start', 'inner' or 'early_stop'.
    """
    return timelines.find_date_gaps(observations(spark, tables_dir))


UNEQUAL_EXPOSURE_SQL = f"""
    WITH {SAMPLES_SQL},
    overall AS (
        SELECT experiment_id, count(*) AS k, min(n) AS min_rows, max(n) AS max_rows,
               first(user_group ORDER BY total DESC, user_group) AS winner_by_total,
               first(user_group ORDER BY mean DESC, user_group) AS winner_by_mean
        FROM variants GROUP BY 1),
    shared_days AS (
        SELECT experiment_id, obs_date FROM samples JOIN overall USING (experiment_id)
        GROUP BY 1, 2, k HAVING count(DISTINCT user_group) = k),
    shared AS (
        SELECT experiment_id, user_group AS winner_on_shared_days, count(DISTINCT obs_date) AS n_days
        FROM samples JOIN shared_days USING (experiment_id, obs_date) GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY sum(net) DESC, user_group) = 1)
    SELECT experiment_id, min_rows, max_rows, winner_by_total, winner_by_mean, coalesce(n_days, 0) AS n_shared_days,
           winner_on_shared_days,
           winner_by_mean != winner_by_total OR coalesce(winner_on_shared_days != winner_by_total, false)
               AS winner_in_doubt
    FROM overall LEFT JOIN shared USING (experiment_id) WHERE min_rows < max_rows"""


def unequal_exposure_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find experiments with unequal sample sizes and flag winners that may lead only because they have more rows.

    ``winner_in_doubt`` is true if a variant other than the winner by total has a higher mean, or a higher total
    on the dates common to all variants.
    """
    return timelines.audit_exposure_imbalance(load_revenue_samples(spark, tables_dir))


DAILY_LEADERS_SQL = f"""
    WITH {SAMPLES_SQL},
    daily AS (
        SELECT experiment_id, user_group, obs_date, sum(net) AS net FROM samples
        WHERE obs_date IS NOT NULL GROUP BY ALL),
    so_far AS (
        SELECT d.experiment_id, d.obs_date, s.user_group, sum(s.net)::DOUBLE AS total
        FROM (SELECT DISTINCT experiment_id, obs_date FROM daily) d
        JOIN daily s ON s.experiment_id = d.experiment_id AND s.obs_date <= d.obs_date GROUP BY ALL),
    leaders AS (
        SELECT experiment_id, obs_date, first(user_group ORDER BY total DESC, user_group) AS leader,
               max(total) AS leader_total, max(total) - list(total ORDER BY total DESC)[2] AS lead_margin
        FROM so_far GROUP BY 1, 2)
    SELECT *,
           coalesce(leader != lag(leader) OVER (PARTITION BY experiment_id ORDER BY obs_date), false) AS leader_changed
    FROM leaders"""


def daily_leader_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the leading variant by cumulative net revenue, and its margin, as of each date.

    Returns one row per experiment and date with data. A variant's running total starts on its first date and is
    forward-filled over missing dates. Frequent ``leader_changed`` flags suggest that variants perform similarly.
    """
    return timelines.compute_daily_leaders(load_revenue_samples(spark, tables_dir))


def sequential_stopping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate early stopping for two-variant experiments using five interim analyses with alpha spending.

    Welch's test runs on the cumulative data after each fifth of an experiment's days, with a progressively less
    strict significance level. Returns one row per interim analysis, up to the first where ``stops`` is true.
    Requires at least five days of data.
    """
    return timelines.run_interim_analyses(load_revenue_samples(spark, tables_dir))


def paired_day_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the winner with each other variant, pairing by date to control for shared daily variation.

    Returns one row per experiment and ``rival``, with a paired t-test of the winner's daily ``mean_lead`` and the
    number of days it led. When variants are positively correlated, this can detect a difference with far fewer
    days than the headline test.
    """
    return paired.run_paired_tests(load_revenue_samples(spark, tables_dir))


def lead_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test whether the winner's daily lead over each other variant is decreasing, increasing or stable.

    New offers often show a novelty effect. Returns one row per experiment and ``rival`` with at least three dates
    in common. ``lead_per_day`` is the slope of the lead, in BRL per day.
    """
    return paired.run_trend_tests(load_revenue_samples(spark, tables_dir))


PARTNER_OVERLAPS_SQL = """
    WITH periods AS (
        SELECT partner, experiment_id, min(obs_date) AS first_day, max(obs_date) AS last_day FROM variant_days
        WHERE partner IS NOT NULL AND obs_date IS NOT NULL GROUP BY 1, 2),
    days AS (
        SELECT *, count(*) OVER (PARTITION BY partner, day) AS n_running
        FROM (SELECT *, first_day + unnest(range(last_day - first_day + 1))::INT AS day FROM periods))
    SELECT partner, experiment_id, first_day, last_day,
           (SELECT count(*) - 1 FROM periods other WHERE other.partner = days.partner
            AND other.first_day <= days.last_day AND other.last_day >= days.first_day) AS n_overlapping,
           count(*) FILTER (n_running = 1) AS n_days_alone, max(n_running) AS peak_running,
           first(day ORDER BY n_running DESC, day) AS peak_day
    FROM days GROUP BY 1, 2, 3, 4"""


def overlapping_experiments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure overlap between experiments for the same partner, since concurrent offers may interfere.

    Returns one row per partner and experiment. An experiment is active from its first to its last date with data
    for that partner. ``n_overlapping`` counts the other experiments that overlap it, and ``n_days_alone`` counts
    days with no overlap. ``peak_running`` is the peak concurrency, including the experiment itself, first reached
    on ``peak_day``.
    """
    return timelines.compute_partner_overlaps(observations(spark, tables_dir))
