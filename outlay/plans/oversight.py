"""Auditing jobs over the strict table cleaned from ``raw_projects``.

Jobs that pass over the table more than once write the columns they need to the
shared folder first, so that it is cleaned once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from outlay.operators import oversight
from outlay.plans.drilldown import published_rows
from outlay.sources import read_table
from outlay.sources.workspace import written

AS_OF = dt.date(2026, 1, 1)
SAMPLE_SEARCH = "river flood control rehabilitation"


def paid_vs_budget(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each region's and category's budget has been paid out."""
    return oversight.paid_vs_budget(published_rows(spark, folder))


def contractor_scorecard(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Whether each contractor's work gets done, and how much of it runs at once."""
    columns = ["contractor", "status", "budget", "start_date", "completion_date"]
    table = written(published_rows(spark, folder).select(*columns), "scorecard")
    return oversight.contractor_scorecard(table, as_of)


def budget_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Contracts far dearer or cheaper than is usual in their category."""
    columns = ["contract_id", "category", "contractor", "region", "budget"]
    return oversight.budget_outliers(written(published_rows(spark, folder).select(*columns), "outliers"))


def map_spending(spark: SparkSession, folder: str) -> DataFrame:
    """Contracts, budget and progress for every feature of the map."""
    return oversight.map_spending(read_table(spark, folder, "region_shapes"), published_rows(spark, folder))


def search_projects(spark: SparkSession, folder: str, query: str = SAMPLE_SEARCH, k: int = 20) -> DataFrame:
    """The ``k`` contracts whose description matches the words of ``query`` best."""
    columns = ["contract_id", "description", "contractor", "region", "status", "budget"]
    counted = oversight.word_counts(published_rows(spark, folder).select(*columns), oversight.query_words(query))
    return oversight.best_matches(written(counted, "search"), k)


def split_contract_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """One contractor's contracts within a kilometre and a year of each other."""
    columns = ["contract_id", "contractor", "budget", "start_date", "latitude", "longitude"]
    return oversight.split_contract_pairs(written(published_rows(spark, folder).select(*columns), "sites"))
