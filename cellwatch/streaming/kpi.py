"""KPI samples as a stream: breach counts per site and calendar day.

Samples are parsed as in the batch cleaner and flagged against the catalogue
rules on their raw values (no grid, no imputation). Exact repeats of a raw row
are removed by Spark's streaming de-duplication, whose state remembers every
distinct row seen, so a repeat arriving days later is still recognised. Each
micro-batch then adds its per-(site, day) partial counts as its own folder; the
result sums the partials, so a late sample lands in its own day and a replayed
micro-batch rewrites its folder instead of counting twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.config import KPI_COLUMNS
from cellwatch.functions.catalog import Rules
from cellwatch.operators.kpi import breach_flags, clean_kpi_timestamps
from cellwatch.streaming.runner import read_batches, read_stream, run_until_drained, write_batch

SITE = "network_element_id"


def count_columns(rules: Rules) -> list[str]:
    return ["n_samples", "n_any_breach"] + [f"{r.metric}_breaches" for r in rules.kpi]


def breach_counts(samples: DataFrame, rules: Rules) -> DataFrame:
    """Per (site, day) sample count, samples with any breach and breaches per metric."""
    flagged = breach_flags(samples, rules)
    aggs = [F.count(F.lit(1)).alias("n_samples"), F.count_if(F.col("any_breach")).alias("n_any_breach")]
    aggs += [F.count_if(F.col(f"{r.metric}_breach")).alias(f"{r.metric}_breaches") for r in rules.kpi]
    return flagged.groupBy(SITE, F.to_date("timestamp").alias("day")).agg(*aggs)


def distinct_samples(raw_stream: DataFrame) -> DataFrame:
    """Parsed samples with a site, each distinct raw row once."""
    distinct = raw_stream.dropDuplicates(list(KPI_COLUMNS))
    return clean_kpi_timestamps(distinct).filter(F.col(SITE).isNotNull())


def start_breach_counts(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    rules: Rules,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Stream raw KPI samples under ``source`` into per-batch breach counts and wait for it."""
    samples = distinct_samples(read_stream(spark, source, "kpi_samples", max_files_per_trigger))

    def fold(batch: DataFrame, batch_id: int) -> None:
        write_batch(breach_counts(batch, rules), store, batch_id)

    writer = samples.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
    run_until_drained(writer, trigger)


def read_breach_counts(spark: SparkSession, store: str, rules: Rules) -> DataFrame:
    """Breach counts per (site, day) as the stored micro-batches stand now."""
    names = count_columns(rules)
    parts = read_batches(spark, store)
    if parts is None:
        schema = f"{SITE} string, day date, " + ", ".join(f"{c} bigint" for c in names)
        return spark.createDataFrame([], schema)
    return parts.groupBy(SITE, "day").agg(*[F.sum(c).cast("bigint").alias(c) for c in names])


# Reference statement (DuckDB) of the counts once every sample has arrived, used
# to test the streaming job: distinct raw rows, parsed, flagged on raw values.
def _reference_sql() -> dict[str, str]:
    from cellwatch.config import METRICS
    from cellwatch.operators.alarms import WALLCLOCK_SQL

    parse = WALLCLOCK_SQL.format(c='"timestamp"')
    cmp = "(CASE WHEN c.{m}__dir = 'below' THEN {v} < {t} ELSE {v} > {t} END)"
    flags = []
    for m in METRICS:
        v = f"CASE WHEN isnan(s.{m}) THEN NULL ELSE s.{m} END"
        generic = cmp.format(m=m, v=v, t=f"c.{m}__t")
        by_tech = (
            f"CASE s.technology WHEN '4G' THEN {cmp.format(m=m, v=v, t=f'c.{m}__t4')} "
            f"WHEN '5G' THEN {cmp.format(m=m, v=v, t=f'c.{m}__t5')} ELSE false END"
        )
        flags.append(
            f"coalesce(CASE WHEN c.{m}__t4 IS NOT NULL OR c.{m}__t5 IS NOT NULL THEN {by_tech} ELSE {generic} END, false) AS {m}_b"
        )
    cat = ", ".join(
        f"max(breach_direction) FILTER (WHERE metric = '{m}') AS {m}__dir, max(threshold) FILTER (WHERE metric = '{m}') AS {m}__t, "
        f"max(threshold_4g) FILTER (WHERE metric = '{m}') AS {m}__t4, max(threshold_5g) FILTER (WHERE metric = '{m}') AS {m}__t5"
        for m in METRICS
    )
    counts = ", ".join(f"count_if({m}_b) AS {m}_breaches" for m in METRICS)
    any_b = " OR ".join(f"{m}_b" for m in METRICS)
    return {
        "kpi_breach_stream": f"""WITH distinct_rows AS (SELECT DISTINCT * FROM kpi_samples),
c AS (SELECT {cat} FROM kpi_catalog),
parsed AS (SELECT s.network_element_id, {parse} AS ts, {", ".join(flags)}
  FROM distinct_rows s CROSS JOIN c)
SELECT network_element_id, CAST(ts AS DATE) AS day, count(*) AS n_samples, count_if({any_b}) AS n_any_breach, {counts}
FROM parsed WHERE ts IS NOT NULL AND network_element_id IS NOT NULL GROUP BY ALL""",
    }


REFERENCE_SQL = _reference_sql()
