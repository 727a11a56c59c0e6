"""Lineage events derived from the stage inputs and outputs recorded in the ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.values import map_lookup
from reelmart.operators.rows import first_per_key, union_all
from reelmart.plans.ledger import FAILED, STARTED, STOPPED, SUCCEEDED
from reelmart.session import checkpoint_with_metric

_EVENT_TYPES = {
    STARTED: "START",
    SUCCEEDED: "COMPLETE",
    FAILED: "FAIL",
    STOPPED: "ABORT",
}


def _run_id() -> Column:
    """Build a name-based UUID, so resending a ledger entry does not create a duplicate run."""
    digest = F.md5(F.concat_ws("/", "run_date", "stage", "attempt"))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )


def _tag_direction(datasets_col: str, direction: str) -> Column:
    return F.transform(
        datasets_col, lambda dataset: dataset.withField("direction", F.lit(direction))
    )


def build_dataset_events(entries: DataFrame) -> DataFrame:
    """Return one row per stage attempt and input or output dataset, with the dataset's columns.

    Start events and attempts that did not complete produce a single row with a null dataset.
    """
    datasets = F.concat(
        _tag_direction("inputs", "read"), _tag_direction("outputs", "write")
    )
    return entries.withColumn("touched", F.explode_outer(datasets)).select(
        "run_date",
        "entry_no",
        "stage",
        "attempt",
        _run_id().alias("run_id"),
        map_lookup(F.col("status"), _EVENT_TYPES).alias("event_type"),
        "touched.direction",
        F.col("touched.name").alias("dataset"),
        F.array_join("touched.columns", ",").alias("columns"),
        "touched.n_rows",
    )


def find_upstream_datasets(entries: DataFrame) -> DataFrame:
    """Return each model's transitive dependencies, using the latest successful build per model.

    ``distance`` is 1 for a model's direct inputs, 2 for their inputs, and so on.
    """

    def to_qualified_name(dataset: Column) -> Column:
        return F.translate(dataset["name"], ":", ".")

    completed = entries.filter(F.col("status") == SUCCEEDED)
    latest = first_per_key(
        completed, ["stage"], [F.desc("recorded_at"), F.desc("entry_no")]
    )
    output = F.col("outputs")[0]
    source = F.col("source")
    direct_deps = latest.withColumn("source", F.explode("inputs")).select(
        to_qualified_name(output).alias("model"),
        to_qualified_name(source).alias("upstream"),
        F.lit(1).alias("distance"),
        output["n_rows"].alias("model_rows"),
        source["n_rows"].alias("upstream_rows"),
        _run_id().alias("run_id"),
    )
    direct_deps, n_found = checkpoint_with_metric(direct_deps, F.count("*"))
    edges = direct_deps.select(F.col("model").alias("via"), "upstream", "upstream_rows")
    levels = [direct_deps]
    while n_found:
        frontier = levels[-1].withColumnRenamed("upstream", "via").drop("upstream_rows")
        next_hop = frontier.join(edges, "via").withColumn(
            "distance", F.col("distance") + 1
        )
        unvisited = next_hop.join(union_all(levels), ["model", "upstream"], "anti")
        deduped = first_per_key(unvisited, ["model", "upstream"], ["via"]).select(
            *direct_deps.columns
        )
        level, n_found = checkpoint_with_metric(deduped, F.count("*"))
        levels.append(level)
    return union_all(levels)


def build_run_events(entries: DataFrame, namespace: str = "reelmart") -> DataFrame:
    """Serialize each ledger entry as a JSON ``event`` to send to a lineage catalog."""

    def to_event_dataset(dataset: Column) -> Column:
        fields = F.transform(
            dataset["columns"], lambda name: F.struct(name.alias("name"))
        )
        return F.struct(
            F.lit(namespace).alias("namespace"),
            dataset["name"].alias("name"),
            F.struct(F.struct(fields.alias("fields")).alias("schema")).alias("facets"),
        )

    event = F.struct(
        map_lookup(F.col("status"), _EVENT_TYPES).alias("eventType"),
        F.col("recorded_at").alias("eventTime"),
        F.struct(_run_id().alias("runId")).alias("run"),
        F.struct(
            F.lit(namespace).alias("namespace"), F.col("stage").alias("name")
        ).alias("job"),
        F.transform("inputs", to_event_dataset).alias("inputs"),
        F.transform("outputs", to_event_dataset).alias("outputs"),
    )
    return entries.select("run_date", "entry_no", F.to_json(event).alias("event"))
