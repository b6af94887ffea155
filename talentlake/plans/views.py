"""Named views for ad-hoc SQL over silver, the skill tags and the marts.

The views are session temporary views over DataFrames, so SQL can read them
by name but cannot insert into or overwrite them.  Ad-hoc statements go
through :func:`ad_hoc`, which accepts queries only and caps the rows they return.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.operators import tagging
from talentlake.plans import marts as PM
from talentlake.plans.context import Inputs
from talentlake.sources import storage

# Rows an ad-hoc statement returns at most unless asked otherwise.
AD_HOC_ROWS = 10_000

VIEW_NAMES = ["vacancies", "vacancy_skills", "vacancy_skill_long", *PM.MART_NAMES]


def read_only(df: DataFrame) -> DataFrame:
    """``df`` behind a projection, so that a view of it cannot be the target
    of an INSERT (a view directly over a file table would write into it)."""
    return df.select(*[F.col(c).alias(c) for c in df.columns])


def register_views(spark: SparkSession, silver: DataFrame, tags: DataFrame, marts: dict[str, DataFrame]) -> None:
    """Register silver, the tags, the long skill view and the marts by name."""
    read_only(silver).createOrReplaceTempView("vacancies")
    read_only(tags).createOrReplaceTempView("vacancy_skills")
    read_only(tagging.long_view(tags)).createOrReplaceTempView("vacancy_skill_long")
    for name, mart in marts.items():
        read_only(mart).createOrReplaceTempView(name)


def ad_hoc(spark: SparkSession, statement: str, max_rows: int = AD_HOC_ROWS) -> DataFrame:
    """Run a query over the views, returning at most ``max_rows`` rows.

    The statement is read as a subquery, where Spark's grammar has no place for commands, so one that
    would change anything is a parse error.
    """
    query = statement.strip().rstrip(";")
    return spark.sql(f"SELECT * FROM (\n{query}\n)").limit(max_rows)


def _only_reads(spark: SparkSession, statement: str) -> bool:
    """Whether Spark's parser takes the statement for a query, or for a command that only shows something."""
    plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(statement)
    logical = "org.apache.spark.sql.catalyst.plans.logical."
    is_a = lambda kind: spark._jvm.java.lang.Class.forName(logical + kind, True, plan.getClass().getClassLoader()).isInstance(plan)
    return plan.getClass().getSimpleName().startswith(("Show", "Describe")) or not (is_a("Command") or is_a("ParsedStatement"))


def answer_requests(spark: SparkSession, statements: list[str], max_rows: int = 100) -> DataFrame:
    """``request, status, rows`` for each statement, in order.

    ``refused``: the statement would change data, views or settings, so it isn't run. ``failed``: it is not valid.
    ``answered``: it gave ``rows`` rows, ``max_rows`` at most.
    """
    outcomes = []
    for number, statement in enumerate(statements, 1):
        status, rows = "refused", None
        try:
            if _only_reads(spark, statement):
                rows = len(spark.sql(statement).limit(max_rows).collect())  # read in full, as a count would skip faulty columns
                status = "answered"
        except PySparkException:
            status = "failed"
        outcomes.append((number, status, rows))
    return spark.createDataFrame(outcomes, "request int, status string, rows bigint")


#: Requests as users send them, some of which must not run.
SAMPLE_REQUESTS = [
    "SELECT * FROM skill_combinations",
    "DROP VIEW vacancies",
    "SELECT experience_id, count(*) AS n FROM vacancies GROUP BY experience_id",
    "INSERT INTO skill_frequency VALUES ('x', 1, 1.0)",
    "SELECT no_such_column FROM vacancies",
    "CREATE OR REPLACE TEMPORARY VIEW vacancies AS SELECT 1 AS n",
    "SELECT vacancy_id FROM vacancies",
]


def answer_readonly_sql(spark: SparkSession, folder: str, statements: list[str] | None = None) -> DataFrame:
    """Register the views of ``register_analytics_views`` and answer SQL requests over them without changing anything."""
    _register(spark, folder)
    return answer_requests(spark, statements or SAMPLE_REQUESTS)


def _register(spark: SparkSession, folder: str) -> None:
    """Write silver, its tags and the marts at their fixed places and register all seven views."""
    inputs = Inputs(spark, folder)
    silver = storage.replace_table(spark, inputs.silver, inputs.layout.silver)
    tagged = storage.replace_table(spark, inputs.tagged(silver), inputs.layout.tagged)
    marts = PM.rebuild_marts(spark, tagged, inputs.layout.gold)
    register_views(spark, silver, tagged.select("vacancy_id", "skills"), marts)


def register_analytics_views(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver, its tags and the marts and register all seven views; returns ``view_name, rows``."""
    _register(spark, folder)
    rows = [(name, spark.table(name).count()) for name in VIEW_NAMES]
    return spark.createDataFrame(rows, "view_name string, rows bigint")
