"""KPI and alarm rule catalogues compiled into Spark expressions.

The KPI catalogue has one row per metric. It is read once and turned into literal
expressions, so that breach flags and weights are evaluated inside generated code.
The alarm catalogue may hold any number of types and is joined.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.config import OTHER_CATEGORY, SEVERITY_ORDER, UNKNOWN_SEVERITY_RANK, METRICS

# Technologies that carry their own threshold columns in the KPI catalogue.
TECHNOLOGY_THRESHOLD_COLUMNS = (("4G", "threshold_4g"), ("5G", "threshold_5g"))


@dataclass(frozen=True)
class KpiRule:
    metric: str
    display_name: str
    direction: str  # "below" or "above"
    threshold: float
    per_technology: tuple[tuple[str, float | None], ...]
    weight: float
    higher_is_better: bool

    @property
    def has_technology_thresholds(self) -> bool:
        return any(t is not None for _, t in self.per_technology)


@dataclass(frozen=True)
class Rules:
    """Compiled KPI rules in metric order, and the alarm catalogue."""

    kpi: tuple[KpiRule, ...]
    alarm_catalog: DataFrame

    @property
    def metrics(self) -> tuple[str, ...]:
        return tuple(r.metric for r in self.kpi)

    def rule(self, metric: str) -> KpiRule:
        for r in self.kpi:
            if r.metric == metric:
                return r
        raise KeyError(metric)

    @property
    def total_weight(self) -> float:
        return float(sum(r.weight for r in self.kpi))


def load_kpi_rules(kpi_catalog: DataFrame, metrics: tuple[str, ...] = METRICS) -> tuple[KpiRule, ...]:
    cols = set(kpi_catalog.columns)
    tech_cols = [(tech, c) for tech, c in TECHNOLOGY_THRESHOLD_COLUMNS if c in cols]
    by_metric = {}
    for row in kpi_catalog.where(F.col("metric").isin(*metrics)).collect():
        d = row.asDict()
        by_metric[d["metric"]] = KpiRule(
            metric=d["metric"],
            display_name=d["display_name"],
            direction=d["breach_direction"],
            threshold=float(d["threshold"]),
            per_technology=tuple((tech, None if d[c] is None else float(d[c])) for tech, c in tech_cols),
            weight=float(d["health_weight"]),
            higher_is_better=bool(d["higher_is_better"]),
        )
    return tuple(by_metric[m] for m in metrics if m in by_metric)


def load_rules(kpi_catalog: DataFrame, alarm_catalog: DataFrame, metrics: tuple[str, ...] = METRICS) -> Rules:
    return Rules(kpi=load_kpi_rules(kpi_catalog, metrics), alarm_catalog=alarm_catalog)


def crosses(direction: str, value: Column, threshold: Column | float) -> Column:
    """Strict threshold test by direction; null when the value is null."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return value < t if direction == "below" else value > t


def generic_breach(rule: KpiRule, value: Column) -> Column:
    """Breach against the generic threshold whatever the technology; never null."""
    return F.coalesce(crosses(rule.direction, value, rule.threshold), F.lit(False))


def breach(rule: KpiRule, value: Column, technology: Column | None) -> Column:
    """Breach flag of one metric value, never null.

    A metric with per-technology thresholds is judged by its technology's
    threshold, and never breaches on a technology without one (or a null
    technology). Other metrics use the generic threshold for every technology.
    """
    if rule.has_technology_thresholds and technology is not None:
        expr = None
        for tech, t in rule.per_technology:
            if t is None:
                continue
            cond = crosses(rule.direction, value, t)
            expr = F.when(technology == F.lit(tech), cond) if expr is None else expr.when(technology == F.lit(tech), cond)
        return F.coalesce(expr, F.lit(False))
    return generic_breach(rule, value)


def worst_aggregate(rule: KpiRule, value: Column) -> Column:
    """Worst value of a run: the minimum for a lower bound, else the maximum."""
    return F.min(value) if rule.direction == "below" else F.max(value)


def literal_map(pairs) -> Column:
    items = []
    for k, v in pairs:
        items.extend([F.lit(k), F.lit(v)])
    return F.create_map(*items) if items else F.create_map()


def with_category(df: DataFrame, rules: Rules) -> DataFrame:
    """Add ``alarm_category`` as the catalogue has it for the alarm type, ``Other`` when unknown or null."""
    known = rules.alarm_catalog.select("alarm_type", F.col("alarm_category").alias("_category")).dropDuplicates(["alarm_type"])
    category = F.coalesce("_category", F.lit(OTHER_CATEGORY)).alias("alarm_category")
    return df.join(known, "alarm_type", "left").select(*df.columns, category)


def severity_rank_of(severity: Column) -> Column:
    """1 for Critical through 4 for Warning, 99 for any other or missing severity."""
    ranks = [(s, i + 1) for i, s in enumerate(SEVERITY_ORDER)]
    return F.coalesce(F.try_element_at(literal_map(ranks), severity), F.lit(UNKNOWN_SEVERITY_RANK)).cast("int")


def display_of(rules: Rules, metric: Column) -> Column:
    return F.try_element_at(literal_map([(r.metric, r.display_name) for r in rules.kpi]), metric)


def direction_of(rules: Rules, metric: Column) -> Column:
    return F.try_element_at(literal_map([(r.metric, r.direction) for r in rules.kpi]), metric)


def threshold_of(rules: Rules, metric: Column) -> Column:
    return F.try_element_at(literal_map([(r.metric, float(r.threshold)) for r in rules.kpi]), metric)
