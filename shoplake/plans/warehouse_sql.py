"""Read-only SQL over the eight warehouse tables.

A question arrives as one Spark SQL query.  It runs in a session of its own, where
only the warehouse tables are registered, and comes back as a lazy DataFrame.
Before anything runs the text is parsed as a query: ``spark.sql`` would carry out a
command (DROP, INSERT, CREATE, ...) at once, so commands, several statements and
anything that is not a query are refused.  Then the analysed plan is looked at, where
every table and function has its full name however the text spells it: other tables,
files named as tables and functions that call JVM methods are refused too.
"""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import model as Mdl
from shoplake.plans.serving import build_serving_table
from shoplake.plans.warehouse import read_warehouse, warehouse_rows
from shoplake.schemas import WAREHOUSE_TABLES
from shoplake.sources.tables import SourceTables


# In an analysed plan: calls of JVM methods, and tables of a catalog, whose names have several parts.
JVM_CALL = re.compile(r"\b(?:reflect|try_reflect|java_method)\(", re.IGNORECASE)
PLAN_FIELDS = "spark.sql.debug.maxToStringFields"
CATALOG_TABLE = re.compile(r"^[\s:+-]*SubqueryAlias (\S+\.\S+)", re.MULTILINE)


class NotAQuery(ValueError):
    """The SQL text is not a single read-only query."""


def ensure_query(spark: SparkSession, text: str) -> None:
    """Raise ``NotAQuery`` unless ``text`` parses as exactly one query.

    Uses the session's own SQL parser (``parseQuery``), which accepts SELECT and WITH
    queries and rejects commands, several statements and a trailing semicolon.  The
    parser is reached through the JVM session, which Spark Connect does not expose;
    there the text is refused unless it starts a query.
    """
    jsession = getattr(spark, "_jsparkSession", None)
    if jsession is None:
        head = text.lstrip().split(None, 1)[0].upper() if text.strip() else ""
        if head not in {"SELECT", "WITH"} or ";" in text:
            raise NotAQuery("only a single SELECT or WITH query is accepted")
        return
    try:
        jsession.sessionState().sqlParser().parseQuery(text)
    except Exception as exc:
        raise NotAQuery(str(exc).splitlines()[0]) from exc


def warehouse_sql(spark: SparkSession, tables: dict[str, DataFrame], text: str, args: dict | None = None) -> DataFrame:
    """Run one read-only query over the given warehouse tables; returns a lazy DataFrame.

    The tables are registered as temporary views of ``spark``; pass a session made
    with ``spark.newSession()`` to keep them apart from the caller's views.
    """
    ensure_query(spark, text)
    spark.conf.set("spark.sql.runSQLOnFiles", "false")  # else a query could name any file as a table
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    answer = spark.sql(text, args or {})
    plan = analysed_plan(answer)
    if JVM_CALL.search(plan):
        raise NotAQuery("functions that call JVM methods are not accepted")
    if other := CATALOG_TABLE.search(plan):
        raise NotAQuery(f"{other[1]} is not a warehouse table")
    return answer


def analysed_plan(df: DataFrame) -> str:
    """The query as Spark understood it, before anything runs, with all fields of every step."""
    active = SparkSession.getActiveSession() or df.sparkSession  # its setting holds when a plan becomes text
    fields = active.conf.get(PLAN_FIELDS)
    active.conf.set(PLAN_FIELDS, str(2**31 - 1))
    try:
        if hasattr(df, "_jdf"):
            return df._jdf.queryExecution().analyzed().toString()
        with redirect_stdout(StringIO()) as text:  # Spark Connect has no JVM objects
            df.explain(extended=True)
        return text.getvalue()
    finally:
        active.conf.set(PLAN_FIELDS, fields)


def warehouse_tables_from_root(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The eight stored warehouse tables of a lake."""
    return {t: read_warehouse(spark, root, t) for t in WAREHOUSE_TABLES}


def warehouse_tables_from_sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The eight warehouse tables as they would be loaded from a snapshot folder."""
    shop = Mdl.Shop.from_sources(SourceTables(spark, source_dir))
    return {t: warehouse_rows(build_serving_table(shop, t), t) for t in WAREHOUSE_TABLES}


# Example question: paid revenue and orders by country and carrier.
PAID_REVENUE_BY_COUNTRY_AND_CARRIER = """
SELECT l.country, s.carrier,
       count(DISTINCT f.order_id) AS orders,
       CAST(sum(f.quantity * f.price) AS DECIMAL(38,2)) AS revenue
FROM fact_orders f
JOIN (SELECT location_key, max(country) AS country FROM dim_location GROUP BY location_key) l
  ON f.location_id = l.location_key
JOIN dim_shipments s ON f.shipment_id = s.shipment_key
GROUP BY l.country, s.carrier
"""


def warehouse_sql_job(spark: SparkSession, source_dir: str, text: str = PAID_REVENUE_BY_COUNTRY_AND_CARRIER) -> DataFrame:
    """Answer one SQL query over the warehouse tables built from a snapshot folder."""
    session = spark.newSession()
    tables = warehouse_tables_from_sources(session, source_dir)
    return warehouse_sql(session, tables, text)
