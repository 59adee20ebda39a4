"""One build of all layers, each in a schema of its own, with the declared checks run on what was built."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netkeep.operators.checks import DECLARED_ASSERTIONS, check_report
from netkeep.plans.marts import MARTS
from netkeep.sources.catalog import publish_views

# Schema of each view; marts are tables in MARTS_SCHEMA.
VIEW_SCHEMAS = {
    "stage_charges": "staging", "stage_activity": "staging", "stage_journal": "staging",
    "enrich_charges": "intermediate", "classify_activity": "intermediate",
}
MARTS_SCHEMA = "marts"
# Layer under which the checks of a schema's relations are declared.
_LAYERS = {"staging": "staging", "intermediate": "intermediate", MARTS_SCHEMA: "mart"}


def build_warehouse(spark: SparkSession, views: Mapping[str, str], publish_marts: Callable[[str], DataFrame]) -> DataFrame:
    """Publish the views and, by publish_marts(schema), the mart tables; then check them.

    Returns one row per relation: layer, relation, kind, row_count, check_count and
    failed_check_count. The checks read the relations just built. A failing check is reported
    and leaves the build in place.
    """
    counts = publish_views(spark, views, VIEW_SCHEMAS).select(F.col("view_name").alias("relation"), F.lit("view").alias("kind"), "row_count")
    counts = counts.union(publish_marts(MARTS_SCHEMA).select("table_name", F.lit("table"), "row_count"))

    schemas = {**VIEW_SCHEMAS, **dict.fromkeys(MARTS, MARTS_SCHEMA)}
    built = {(_LAYERS[schema], name): spark.table(f"{schema}.{name}") for name, schema in schemas.items()}
    report = check_report(built, [a for a in DECLARED_ASSERTIONS if (a.layer, a.relation) in built], same_values={})
    checked = report.groupBy("relation").agg(F.count("*").alias("check_count"), F.count_if(F.col("status") == "fail").alias("failed_check_count"))
    layer = F.element_at(F.create_map(*[F.lit(x) for pair in schemas.items() for x in pair]), F.col("relation"))
    return counts.join(checked, "relation", "left").select(
        layer.alias("layer"), "relation", "kind", "row_count",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("check_count", "failed_check_count")],
    )
