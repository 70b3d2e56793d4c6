"""Alert rules on the scoring service's CPU usage and replica count."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    lit,
    sort_array,
    when,
)

from fraudlens.functions.numeric import all_of, any_of, holds
from fraudlens.functions.timestamps import period_start
from fraudlens.operators.series import (
    EvaluationGrid,
    SeriesSelector,
    find_episodes,
    with_time_buckets,
    evaluate_series,
)

# Kubernetes metrics used by the rules, and the labels that identify a container's series.
CPU_USAGE_METRIC = "container_cpu_usage_seconds_total"
RESOURCE_REQUEST_METRIC = "kube_pod_container_resource_requests"
REPLICAS_METRIC = "kube_deployment_status_replicas"
CONTAINER_LABELS = ("cluster_name", "namespace", "pod", "container")
POD_LABELS = ("cluster_name", "pod")
BREACH_KEY = ("cluster_name", "rule", "pod")

DIGEST_PERIOD = timedelta(minutes=5)


@dataclass(frozen=True)
class AlertRule:
    """An alert rule that fires once all of its conditions have been true for the ``hold`` duration.

    A rule is evaluated either per pod or per cluster. Cluster-level rules use the maximum utilisation
    across the cluster's pods.
    """

    name: str
    severity: str
    hold: timedelta
    utilisation_above: float | None = None
    replicas_equal: int | None = None
    per_pod: bool = False

    def __post_init__(self) -> None:
        if self.utilisation_above is None and self.replicas_equal is None:
            raise ValueError(f"rule {self.name} has no condition")
        if self.per_pod and self.replicas_equal is not None:
            raise ValueError(
                f"rule {self.name} watches pods, which have no replica count"
            )

    def conditions(self) -> list[Column]:
        """Return the rule's predicates on the ``utilisation`` and ``replicas`` columns."""
        predicates = []
        if self.utilisation_above is not None:
            predicates.append(col("utilisation") > self.utilisation_above)
        if self.replicas_equal is not None:
            predicates.append(col("replicas") == self.replicas_equal)
        return predicates


@dataclass(frozen=True)
class Service:
    """Series selectors for a monitored service. The CPU selectors must match one container per pod."""

    cpu_usage: SeriesSelector
    cpu_request: SeriesSelector
    replicas: SeriesSelector

    def __post_init__(self) -> None:
        for selector in (self.cpu_usage, self.cpu_request):
            if not {"namespace", "container"} <= selector.equals.keys():
                raise ValueError(
                    f"the selector of {selector.metric} must name one namespace and one container"
                )

    @classmethod
    def deployed_as(cls, namespace: str, name: str) -> "Service":
        """Build the selectors for a deployment that uses ``name`` as its container name and pod name prefix."""
        container_labels = {"namespace": namespace, "container": name}
        pod_patterns = {"pod": f"{name}-.*"}
        return cls(
            cpu_usage=SeriesSelector(CPU_USAGE_METRIC, container_labels, pod_patterns),
            cpu_request=SeriesSelector(
                RESOURCE_REQUEST_METRIC,
                {**container_labels, "resource": "cpu"},
                pod_patterns,
            ),
            replicas=SeriesSelector(
                REPLICAS_METRIC, {"namespace": namespace, "deployment": name}
            ),
        )

    def select(self, samples: DataFrame, rules: Sequence[AlertRule] = ()) -> DataFrame:
        """Select each pod's CPU counter and request gauge, plus the replica gauge (null pod) if a rule needs it."""
        is_counter = self.cpu_usage.condition()
        is_pod_metric = (is_counter | self.cpu_request.condition()) & col(
            "pod"
        ).isNotNull()
        needs_replicas = any(rule.replicas_equal is not None for rule in rules)
        selected = samples.filter(
            is_pod_metric | self.replicas.condition()
            if needs_replicas
            else is_pod_metric
        )
        pod = when(is_pod_metric, col("pod")).alias("pod")
        return selected.select(
            "cluster_name", pod, "ts", "value", holds(is_counter).alias("is_counter")
        )


# The scoring service, which scales up to six replicas, and its three alert rules.
SCORING_SERVICE = Service.deployed_as(namespace="fraud", name="fraud-api")
POD_HIGH_CPU = AlertRule(
    "pod_high_cpu", "warning", timedelta(minutes=5), utilisation_above=0.8, per_pod=True
)
AT_MAX_REPLICAS = AlertRule(
    "at_max_replicas", "info", timedelta(minutes=2), replicas_equal=6
)
SATURATED = AlertRule(
    "saturated_at_max_replicas",
    "critical",
    timedelta(minutes=5),
    utilisation_above=0.8,
    replicas_equal=6,
)
RULES = (POD_HIGH_CPU, AT_MAX_REPLICAS, SATURATED)


def compute_signals(
    bucketed_samples: DataFrame, grid: EvaluationGrid = EvaluationGrid()
) -> DataFrame:
    """Run ``evaluate_series`` and add the signals used by rules: pod ``utilisation`` and cluster ``replicas``.

    Utilisation is CPU usage divided by the CPU request, and is null unless the request is positive.
    """
    gauge = col("gauge")
    return evaluate_series(bucketed_samples, POD_LABELS, grid).withColumns(
        {
            "utilisation": when(gauge > 0, col("rate") / gauge),
            "replicas": when(col("pod").isNull(), gauge),
        }
    )


def pod_utilisation(
    samples: DataFrame,
    service: Service = SCORING_SERVICE,
    grid: EvaluationGrid = EvaluationGrid(),
) -> DataFrame:
    """Return each pod's CPU rate as a fraction of its CPU request, at every tick where both are available."""
    signals = compute_signals(
        with_time_buckets(service.select(samples), grid), grid
    ).filter(col("utilisation").isNotNull())
    metrics = [
        col("rate").alias("cpu_rate"),
        col("gauge").alias("requested_cores"),
        "utilisation",
    ]
    return signals.select(*POD_LABELS, "tick", *metrics)


def meets_any_condition(rules: Sequence[AlertRule]) -> Column:
    """Return a predicate matching the ``compute_signals`` rows that meet at least one condition of any rule."""
    return any_of(condition for rule in rules for condition in rule.conditions())


def rule_episodes(
    signals: DataFrame,
    rules: Sequence[AlertRule],
    grid: EvaluationGrid = EvaluationGrid(),
) -> DataFrame:
    """Find each maximal run of ticks in the ``compute_signals`` output that meets all of a rule's conditions.

    ``fired_at`` is null if the run ends before the rule's ``hold`` duration has elapsed. ``pod`` is empty
    for cluster-level rules.
    """
    return breach_runs_to_alerts(
        find_episodes(
            rule_breaches(signals, rules), BREACH_KEY, col("utilisation"), grid
        ),
        rules,
    )


def rule_breaches(signals: DataFrame, rules: Sequence[AlertRule]) -> DataFrame:
    """Explode the ``compute_signals`` output into a row per tick and breached rule, with its index in ``rule``."""
    if not all(rule.per_pod for rule in rules):
        signals = _with_max_pod_utilisation(signals)
    breached_indexes = (
        when(
            (col("pod").isNotNull() == rule.per_pod) & all_of(rule.conditions()), index
        )
        for index, rule in enumerate(rules)
    )
    return signals.withColumn("rule", explode(array(*breached_indexes))).filter(
        col("rule").isNotNull()
    )


def breach_runs_to_alerts(runs: DataFrame, rules: Sequence[AlertRule]) -> DataFrame:
    """Convert maximal runs of ``rule_breaches`` to alerts with the rule's name, severity and firing time."""

    def get_rule_attribute(name: str) -> Column:
        return get(array(*(lit(getattr(rule, name)) for rule in rules)), "rule")

    fired_at = col("started_at") + get_rule_attribute("hold")
    return runs.select(
        "cluster_name",
        get_rule_attribute("name").alias("alert_name"),
        coalesce("pod", lit("")).alias("pod"),
        get_rule_attribute("severity").alias("severity"),
        "started_at",
        when(fired_at <= col("ended_at"), fired_at).alias("fired_at"),
        "ended_at",
        when(get_rule_attribute("utilisation_above").isNotNull(), col("peak")).alias(
            "peak_utilisation"
        ),
    )


def alert_episodes(
    samples: DataFrame,
    rules: Sequence[AlertRule] = RULES,
    service: Service = SCORING_SERVICE,
    grid: EvaluationGrid = EvaluationGrid(),
) -> DataFrame:
    """Return the pending and fired episodes of every rule. The samples are read once for all rules."""
    signals = compute_signals(
        with_time_buckets(service.select(samples, rules), grid), grid
    )
    return rule_episodes(signals.filter(meets_any_condition(rules)), rules, grid)


def digest(alerts: DataFrame, period: timedelta = DIGEST_PERIOD) -> DataFrame:
    """Summarise fired episodes per period and alert, listing the affected clusters."""
    return (
        alerts.filter(col("fired_at").isNotNull())
        .groupBy(
            period_start("fired_at", period).alias("period_start"),
            "alert_name",
            "severity",
        )
        .agg(
            count("*").alias("alert_count"),
            F.min("fired_at").alias("first_fired_at"),
            sort_array(collect_set("cluster_name")).alias("clusters"),
        )
    )


def _with_max_pod_utilisation(signals: DataFrame) -> DataFrame:
    """Set the utilisation of each cluster-level row (null pod) to the maximum across the cluster's pods."""
    rollup_keys = when(col("pod").isNull(), array("pod")).otherwise(
        array("pod", lit(None))
    )
    per_tick = signals.withColumn("pod", explode(rollup_keys)).groupBy(
        *POD_LABELS, "tick"
    )
    return per_tick.agg(
        F.max("utilisation").alias("utilisation"), F.max("replicas").alias("replicas")
    )
