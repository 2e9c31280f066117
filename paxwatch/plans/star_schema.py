"""Publish route traffic for BI tools as a fact table with route and month dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxwatch.functions.numbers import or_zero
from paxwatch.functions.periods import format_month
from paxwatch.operators.cleaning import date_parts, route_label
from paxwatch.operators.ordering import with_row_number
from paxwatch.schemas import MEASURES, ROUTE
from paxwatch.session import run_concurrently
from paxwatch.storage.scratch import checkpoint
from paxwatch.storage.table_set import TableSet, affected_partitions

FACT_TABLE = "fact_route_month"
ROUTE_DIMENSION_TABLE = "dim_route"
MONTH_DIMENSION_TABLE = "dim_month"


def _extend_route_dimension(tables: TableSet, routes: DataFrame, load_no: int) -> None:
    """Assign sequential surrogate keys to new routes. Unlike hashes, these cannot collide at any scale."""
    route_keys = routes.select(*ROUTE).distinct()
    existing_routes = tables.read(
        ROUTE_DIMENSION_TABLE,
        like=route_keys.withColumn("route_id", F.lit(0).cast("bigint")),
    )
    max_id = existing_routes.agg(or_zero(F.max("route_id"))).scalar()
    new_routes = with_row_number(
        route_keys.join(existing_routes, list(ROUTE), "left_anti"), "route_id", ROUTE
    )
    new_routes = new_routes.withColumns(
        {"route_id": F.col("route_id") + max_id, "first_load": F.lit(load_no)}
    )
    tables.append(
        ROUTE_DIMENSION_TABLE, route_label(new_routes, "origin_zone", "destination")
    )


def _extend_month_dimension(tables: TableSet, routes: DataFrame) -> None:
    dates = routes.select("date")
    months = date_parts(
        dates.union(
            tables.read(MONTH_DIMENSION_TABLE, like=dates).select("date")
        ).distinct()
    )
    tables.replace(
        MONTH_DIMENSION_TABLE,
        months.withColumns(
            {"quarter": F.quarter("date"), "label": format_month("date")}
        ),
    )


def publish_star_schema(routes: DataFrame, table_dir: str) -> None:
    """Load a route series: existing routes keep their IDs, and facts are upserted by route and month."""
    tables = TableSet(routes.sparkSession, table_dir)
    load_no = tables.notes.get("loads", 0) + 1
    routes = checkpoint(routes)
    year = F.year("date")
    affected_years, _, _ = run_concurrently(
        routes.sparkSession,
        lambda: affected_partitions(routes, year),
        lambda: _extend_route_dimension(tables, routes, load_no),
        lambda: _extend_month_dimension(tables, routes),
    )
    facts = routes.join(tables.read(ROUTE_DIMENSION_TABLE), list(ROUTE)).select(
        "route_id", "date", "records", *MEASURES
    )
    unchanged_facts = tables.read(FACT_TABLE, affected_years, like=facts).join(
        facts, ["route_id", "date"], "left_anti"
    )
    tables.replace(FACT_TABLE, facts.unionByName(unchanged_facts), year, affected_years)
    tables.commit(loads=load_no)


def route_overview(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each published route with its date range and total passengers from the fact table."""
    tables = TableSet(spark, table_dir)
    totals = (
        tables.read(FACT_TABLE)
        .groupBy("route_id")
        .agg(
            F.count("*").alias("months"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.sum("passengers").alias("passengers"),
        )
    )
    routes = tables.read(ROUTE_DIMENSION_TABLE).join(totals, "route_id")
    return routes.select(
        *ROUTE,
        "route_id",
        "first_load",
        "months",
        "first_date",
        "last_date",
        "passengers"
    )
