"""Transform stage: staging views, trip facts, sample and audit tables, and data quality checks.

The facts are views, so no trip data is copied. In a warehouse they are persistent views that
reflect the current clean and lookup tables. Over unsaved DataFrames they are temporary views.
"""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from cabcarbon.frames import union_with_labels
from cabcarbon.functions.clock import pickup_month
from cabcarbon.operators.facts import (
    CALENDAR_COLUMNS,
    FACT_COLUMNS,
    audit_taxi_types,
    enrich_trips,
    sample_day,
    stage_trips,
    union_trips,
)
from cabcarbon.operators.quality import accepted_values, not_null, run_checks
from cabcarbon.period import DEFAULT_PERIOD, Period
from cabcarbon.plans.load import LOOKUP_TABLE
from cabcarbon.plans.models import ENRICHED_FACT, TRIP_FACT, view_definitions
from cabcarbon.schema import SERVICE_NAMES, SERVICES, Service
from cabcarbon.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SAMPLE_TABLE = "fct_trips_enriched_sample"
AUDIT_TABLE = "distinct_taxi_types"
TESTS_TABLE = "model_tests"

PARTITION_COLUMN = "pickup_month"

MODEL_CHECKS = {
    **{
        s.staging_view: [
            *not_null(*FACT_COLUMNS),
            accepted_values("taxi_type", [s.name]),
        ]
        for s in SERVICES
    },
    ENRICHED_FACT: [
        *not_null(*FACT_COLUMNS, "trip_duration_minutes", "avg_mph", "trip_co2_kgs"),
        *not_null(*CALENDAR_COLUMNS),
        accepted_values("taxi_type", SERVICE_NAMES),
    ],
    LOOKUP_TABLE: not_null("taxi_type", "co2_grams_per_mile"),
}


def publish_temp_view(name: str, df: DataFrame) -> DataFrame:
    """Create or replace the temporary view ``name`` and return a DataFrame that reads from it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_trip_fact(
    clean_dfs: Mapping[Service, DataFrame], period: Period = DEFAULT_PERIOD
) -> dict[str, DataFrame]:
    """Publish a staging view per service and the trip fact over them; return them by name."""
    views = {
        service.staging_view: publish_temp_view(
            service.staging_view, stage_trips(df, service)
        )
        for service, df in clean_dfs.items()
    }
    return views | {
        TRIP_FACT: publish_temp_view(
            TRIP_FACT, union_trips(*views.values(), period=period)
        )
    }


def publish_views(
    clean_dfs: Mapping[Service, DataFrame],
    factors_df: DataFrame,
    period: Period = DEFAULT_PERIOD,
) -> dict[str, DataFrame]:
    """Publish the views from :func:`publish_trip_fact` and the enriched fact on top of them."""
    views = publish_trip_fact(clean_dfs, period)
    enriched_df = enrich_trips(views[TRIP_FACT], factors_df, period)
    return views | {ENRICHED_FACT: publish_temp_view(ENRICHED_FACT, enriched_df)}


def publish_persistent_views(
    warehouse: Warehouse,
    period: Period = DEFAULT_PERIOD,
    materialize_fact: bool = False,
) -> dict[str, DataFrame]:
    """Publish the four views in the warehouse database and return them by name.

    If ``materialize_fact`` is set, write the enriched fact as a table using the current factors.
    """
    models = {}
    for name, query in view_definitions(period).items():
        if materialize_fact and name == ENRICHED_FACT:
            enriched_df = enrich_trips(
                models[TRIP_FACT], warehouse.read(LOOKUP_TABLE), period
            )
            store_enriched_fact(warehouse, enriched_df)
            models[name] = warehouse.read(name).drop(PARTITION_COLUMN)
        else:
            models[name] = warehouse.replace_view(name, query)
    return models


def build_models(
    warehouse: Warehouse,
    views: Mapping[str, DataFrame],
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Rebuild the sample and audit tables and return each model's ``kind`` and row count."""
    tables = warehouse.replace_tables(
        {
            SAMPLE_TABLE: sample_day(views[ENRICHED_FACT], period.start),
            AUDIT_TABLE: audit_taxi_types(views[TRIP_FACT]),
        }
    )
    row_counts = {
        name: df.selectExpr(f"'{kind}' AS kind", "count(*) AS n_rows")
        for kind, models in (("view", views), ("table", tables))
        for name, df in models.items()
    }
    return union_with_labels("model_name", row_counts)


def check_models(models: Mapping[str, DataFrame]) -> DataFrame:
    """Run all data quality checks and return the results, scanning each model once."""
    results = {
        name: run_checks(models[name], checks) for name, checks in MODEL_CHECKS.items()
    }
    return union_with_labels("model_name", results)


def store_enriched_fact(
    warehouse: Warehouse, enriched_df: DataFrame, table: str = ENRICHED_FACT
) -> str:
    """Write the fact table partitioned by pickup month and return its qualified name.

    Queries over short periods benefit from partition pruning. Rebalancing evens out file sizes
    and splits skewed months across multiple tasks.
    """
    with_month_df = enriched_df.select("*", pickup_month())
    rebalanced_df = with_month_df.hint("rebalance", PARTITION_COLUMN)
    warehouse.ensure_table(table, rebalanced_df.schema, [PARTITION_COLUMN])
    existing_months = [
        date.fromisoformat(part[PARTITION_COLUMN])
        for part in warehouse.partitions(table)
    ]
    warehouse.replace_months(table, rebalanced_df, existing_months, PARTITION_COLUMN)
    return warehouse.full_name(table)


def run_transform(
    warehouse: Warehouse,
    period: Period = DEFAULT_PERIOD,
    materialize_fact: bool = False,
) -> DataFrame:
    """Build the models, save their check results, log any failures, and return row counts."""
    views = publish_persistent_views(warehouse, period, materialize_fact)
    row_counts_df = build_models(warehouse, views, period)
    factors_df = warehouse.read(LOOKUP_TABLE)
    results_df = warehouse.replace_table(
        TESTS_TABLE, check_models(views | {LOOKUP_TABLE: factors_df})
    )
    for failure in results_df.where("NOT passed").drop("passed").collect():
        log.warning("%s.%s fails %s in %d rows", *failure)
    return row_counts_df
