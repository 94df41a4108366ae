"""Alerts and notifications for sustained target outages and threshold breaches."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from operator import attrgetter, eq, ge, gt, le, lt, ne, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tillstream.functions.times import (
    MINUTE,
    to_micros,
    micros_between,
    seconds_between,
)
from tillstream.monitoring.samples import BROKER_JOB, UP_METRIC, filter_finite_readings
from tillstream.operators.joins import LookupTable
from tillstream.operators.spacing import throttle_events
from tillstream.operators.timeline import Timeline
from tillstream.sources.storage import materialize

TARGET_KEY = ("site", "instance", "labels")
ANNOTATIONS = ("severity", "summary", "description")
COMPARISONS = {"==": eq, "!=": ne, "<": lt, "<=": le, ">": gt, ">=": ge}

_ALERT_GROUP_KEY = ("site", "alertname")


@dataclass(frozen=True)
class AlertRule:
    """A rule that fires when a target's ``metric`` meets a condition continuously for ``hold``.

    The condition compares each reading with ``threshold``. The rule applies to targets of ``job``,
    or of every other job if ``other_jobs`` is set. The defaults define the shop's broker-down rule.
    """

    name: str = "KafkaBrokerDown"
    severity: str = "critical"
    job: str = BROKER_JOB
    metric: str = UP_METRIC
    hold: timedelta = MINUTE
    repeat: timedelta = 30 * MINUTE
    other_jobs: bool = False
    comparison: str = "=="
    threshold: float = 0
    summary: str = "A broker has stopped answering"
    description: str = (
        "Its scrapes have failed for the whole hold time. Check the listed hosts."
    )

    def checks(self, readings: DataFrame) -> DataFrame:
        """Evaluate matching batch or streaming readings, returning (target, scraped_at, down)."""
        return _evaluate_rules(readings, [self]).drop("job", "alertname")

    def watches(self) -> Column:
        matches_job = col("job") == self.job
        return (~matches_job if self.other_jobs else matches_job) & (
            col("metric") == self.metric
        )

    def is_met(self) -> Column:
        return COMPARISONS[self.comparison](col("reading"), self.threshold)


SHOP_RULES = (
    AlertRule(),
    AlertRule(
        "TargetDown",
        "warning",
        other_jobs=True,
        summary="A supporting service has stopped answering",
        description="A target other than a broker fails its scrapes, so indexing may stall.",
    ),
    AlertRule(
        "BrokerSlow",
        "warning",
        metric="request_wait_ms",
        hold=2 * MINUTE,
        comparison=">",
        threshold=20,
        summary="A broker answers slowly",
        description="Requests keep waiting too long. Look for overload or a failing disk.",
    ),
)


def _evaluate_rules(readings: DataFrame, rules: Sequence[AlertRule]) -> DataFrame:
    """Return one row per sample and matching rule, with ``down`` true if the condition is met."""
    if len({rule.name for rule in rules}) < len(rules) or not rules:
        raise ValueError(
            "there must be at least one rule, and each needs a name of its own"
        )
    results = (
        when(rule.watches(), struct(lit(rule.name), rule.is_met())) for rule in rules
    )
    matched = filter_finite_readings(readings).filter(
        reduce(or_, (rule.watches() for rule in rules))
    )
    exploded_results = inline(array(*results)).alias("alertname", "down")
    return matched.select(*TARGET_KEY, "job", "scraped_at", exploded_results).dropna(
        subset="alertname"
    )


def _get_rule_property(
    rules: Sequence[AlertRule], getter: Callable[[AlertRule], object]
) -> Column:
    """Look up a rule property by each row's ``alertname``."""
    return coalesce(
        *(when(col("alertname") == rule.name, getter(rule)) for rule in rules)
    )


def _find_failure_runs(checks: DataFrame) -> DataFrame:
    """Return each failure run's samples and recovery sample, with the run start as ``active_at``."""
    timeline = Timeline.by_time(
        checks.drop("scraped_at", "down").columns, ["scraped_at"]
    )
    is_down = col("down")
    was_down = coalesce("was_down", lit(False))
    with_previous = timeline.previous(checks.distinct(), was_down=is_down)
    run_samples = materialize(with_previous.filter(is_down | was_down), "down-samples")
    run_start = when(is_down & ~was_down, col("scraped_at"))
    return timeline.running_max(run_samples, active_at=run_start).drop("was_down")


def _is_firing(hold_micros: Column | int) -> Column:
    return col("down") & (micros_between("active_at", "scraped_at") >= hold_micros)


def _summarize_fired_runs(runs: DataFrame, hold_micros: Column | int) -> DataFrame:
    scraped_at = col("scraped_at")
    summaries = runs.groupBy(*runs.drop("scraped_at", "down").columns).agg(
        F.min(when(_is_firing(hold_micros), scraped_at)).alias("fired_at"),
        F.max(when(col("down"), scraped_at)).alias("last_down_at"),
        F.max(when(~col("down"), scraped_at)).alias("resolved_at"),
    )
    return summaries.filter(col("fired_at").isNotNull())


def _compute_alerts(readings: DataFrame, rules: Sequence[AlertRule]) -> DataFrame:
    hold_micros = _get_rule_property(rules, lambda rule: to_micros(rule.hold))
    return _summarize_fired_runs(
        _find_failure_runs(_evaluate_rules(readings, rules)), hold_micros
    )


def raise_alerts(readings: DataFrame, rule: AlertRule = AlertRule()) -> DataFrame:
    """Return one alert per failure run that lasts at least the rule's hold duration.

    A reading that does not meet the condition ends a run; a scrape gap does not.
    """
    timestamp_columns = ("active_at", "fired_at", "last_down_at", "resolved_at")
    severity = lit(rule.severity).alias("severity")
    return _compute_alerts(readings, [rule]).select(
        *TARGET_KEY, "alertname", severity, *timestamp_columns
    )


def backtest_hold_durations(
    readings: DataFrame,
    hold_durations: Sequence[timedelta],
    rule: AlertRule = AlertRule(),
) -> DataFrame:
    """Count ``outages`` and the ``alerts`` they would raise per site and candidate hold duration.

    ``brief_alerts`` counts alerts resolved within a minute of firing, and ``longest_missed_seconds``
    is the longest outage that would not have alerted. A good hold duration keeps both low.
    """
    scraped_at = col("scraped_at")
    is_down = col("down")
    hold_seconds = explode(
        lit([duration.total_seconds() for duration in hold_durations])
    )
    elapsed_seconds = seconds_between("active_at", scraped_at)
    outages = (
        _find_failure_runs(rule.checks(readings))
        .withColumn("hold_seconds", hold_seconds)
        .groupBy(*TARGET_KEY, "active_at", "hold_seconds")
        .agg(
            F.min(
                when(is_down & (elapsed_seconds >= col("hold_seconds")), scraped_at)
            ).alias("fired_at"),
            F.max(when(is_down, elapsed_seconds)).alias("down_seconds"),
            F.max(when(~is_down, scraped_at)).alias("resolved_at"),
        )
    )
    is_brief = micros_between("fired_at", "resolved_at") <= to_micros(MINUTE)
    missed_seconds = when(col("fired_at").isNull(), col("down_seconds"))
    return outages.groupBy("site", "hold_seconds").agg(
        count("*").alias("outages"),
        count("fired_at").alias("alerts"),
        count_if(is_brief).alias("brief_alerts"),
        F.max(missed_seconds).alias("longest_missed_seconds"),
    )


def alert_events(checks: DataFrame, rule: AlertRule = AlertRule()) -> DataFrame:
    """Return each target's 'firing', 'repeat' and 'resolved' events, timestamped at scrape times."""
    runs = _find_failure_runs(checks)
    run_key = [*TARGET_KEY, "active_at"]
    hold_micros = to_micros(rule.hold)
    fired_runs = _summarize_fired_runs(runs, hold_micros)
    throttled = throttle_events(
        runs.filter(_is_firing(hold_micros)), run_key, "scraped_at", rule.repeat
    )
    status = when(col("scraped_at") == col("fired_at"), "firing").otherwise("repeat")
    firing = throttled.join(fired_runs, run_key).select(
        *TARGET_KEY, "scraped_at", status, "active_at"
    )
    resolved = fired_runs.filter(col("resolved_at").isNotNull()).select(
        *TARGET_KEY, "resolved_at", lit("resolved"), "active_at"
    )
    return firing.union(resolved).toDF(*TARGET_KEY, "event_at", "status", "active_at")


def build_notifications(
    readings: DataFrame, rules: Sequence[AlertRule] = (AlertRule(),)
) -> DataFrame:
    """Build notifications for the alert episodes of each site and rule.

    An episode is a continuous period with at least one firing alert. A notification listing the
    firing instances is sent at its start and at every ``repeat`` interval, and a final one is sent
    when all its alerts resolve. An unresolved alert lasts until the site's latest scrape. All rules
    are evaluated in one pass over the samples, and each notification includes its rule's
    ``severity``, ``summary`` and ``description``.
    """
    last_scrapes = readings.groupBy("site").agg(F.max("scraped_at").alias("horizon"))
    joined = LookupTable.store(last_scrapes, "horizons").join_to(
        _compute_alerts(readings, rules), ["site"]
    )
    end_time = coalesce("resolved_at", "horizon").alias("until")
    intervals = joined.select(
        *TARGET_KEY, "job", "alertname", "fired_at", "resolved_at", end_time
    )
    alerts = _with_episode(materialize(intervals, "alerts"))

    # Notifications are indexed from the episode start; an alert appears in those sent while it fires.
    repeat_micros = _get_rule_property(rules, lambda rule: to_micros(rule.repeat))
    first_index = ceil(micros_between("episode_at", "fired_at") / repeat_micros)
    last_index = greatest(
        ceil(micros_between("episode_at", "until") / repeat_micros) - 1, lit(0)
    )
    sent_at = timestamp_micros(
        unix_micros("episode_at") + col("number") * repeat_micros
    )
    instances = sort_array(collect_set("instance")).alias("instances")
    firing = (
        alerts.withColumn(
            "number",
            explode(when(first_index <= last_index, sequence(first_index, last_index))),
        )
        .groupBy(*_ALERT_GROUP_KEY, sent_at.alias("sent_at"))
        .agg(instances, lit("firing").alias("status"))
    )
    all_resolved = bool_and(col("resolved_at").isNotNull())
    resolved = (
        alerts.groupBy(*_ALERT_GROUP_KEY, "episode_at")
        .agg(when(all_resolved, F.max("until")).alias("sent_at"), instances)
        .filter(col("sent_at").isNotNull())
        .select(
            *_ALERT_GROUP_KEY, "sent_at", "instances", lit("resolved").alias("status")
        )
    )
    annotation_columns = (
        _get_rule_property(rules, attrgetter(name)).alias(name) for name in ANNOTATIONS
    )
    return firing.unionByName(resolved).select(
        *_ALERT_GROUP_KEY, "status", "sent_at", "instances", *annotation_columns
    )


def _with_episode(intervals: DataFrame) -> DataFrame:
    """Add ``episode_at``, the start of each group of overlapping or adjacent intervals."""
    timeline = Timeline.by_time(
        _ALERT_GROUP_KEY, ["fired_at", "job", "instance", "labels"]
    )
    with_previous_end = timeline.max_before(intervals, covered_until=col("until"))
    continues_episode = coalesce(col("covered_until") >= col("fired_at"), lit(False))
    episodes = timeline.running_max(
        with_previous_end, episode_at=when(~continues_episode, col("fired_at"))
    )
    return materialize(episodes, "episodes")
