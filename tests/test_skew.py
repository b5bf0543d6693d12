"""A key holding a third of all rows, and a dominant contractor, stay exact and cheap."""

from pyspark.sql import functions as F

from outlay.operators import cleaning, panels, rejections
from outlay.schema import RAW_SCHEMA

ROWS = 30_000


def skewed_raw(spark):
    """Made-up contract rows: every third row repeats the key HOT."""
    i = F.col("id")
    cols = {
        "contractId": F.when(i % 3 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("K"), i.cast("string"))),
        "description": F.concat(F.lit("Works "), (i % 97).cast("string")),
        "category": F.when(i % 2 == 0, F.lit("Roads")).otherwise(F.lit("Bridges")),
        "status": F.lit("Completed"),
        "budget": (i % 1000 + 1).cast("double") * 1000,
        "amountPaid": F.lit(10.0),
        "progress": F.lit(100.0),
        "location": F.struct(F.concat(F.lit("Region "), (i % 4).cast("string")).alias("region"),
                             F.lit("Alpha DEO").alias("province")),
        "contractor": F.when(i % 10 < 8, F.lit("BIG FIRM")).otherwise(F.concat(F.lit("FIRM "), (i % 50).cast("string"))),
        "startDate": F.date_add(F.lit("2015-01-01").cast("date"), (i % 3000).cast("int")),
        "completionDate": F.date_add(F.lit("2016-01-01").cast("date"), (i % 3001).cast("int")),
        "infraYear": F.lit("2016"),
        "programName": F.lit("Roads Program"),
        "sourceOfFunds": F.lit("General Fund"),
        "latitude": F.lit(10.0),
        "longitude": F.lit(120.0),
    }
    frame = spark.range(ROWS).select(*[cols[f.name].cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields])
    return frame.repartition(8)


def test_hot_key_dedup_is_exact_and_limited_before_the_shuffle(spark):
    raw = skewed_raw(spark)
    clean = cleaning.clean_projects(raw)
    assert clean.count() == ROWS - ROWS // 3 + 1
    hot = clean.where(F.col("contract_id") == "HOT").first()
    latest = raw.where(F.col("contractId") == "HOT").agg(F.max("completionDate")).first()[0]
    assert hot["completion_date"] == latest
    plan = clean._jdf.queryExecution().executedPlan().toString()
    exchange_at = plan.index("Exchange")
    assert "WindowGroupLimit" in plan[exchange_at:], "rows must be limited per key before the shuffle"


def test_hot_key_rejections_add_up(spark):
    raw = skewed_raw(spark)
    reasons = {r["reason"]: r["rows"] for r in rejections.drop_reasons(raw).collect()}
    assert reasons == {"kept": ROWS - ROWS // 3 + 1, "superseded": ROWS // 3 - 1}
    tagged = rejections.tag_rejections(raw).groupBy("reason").count().collect()
    assert {r["reason"]: r["count"] for r in tagged} == {"superseded": ROWS // 3 - 1}


def test_dominant_contractor_leads_every_region(spark):
    clean = cleaning.clean_projects(skewed_raw(spark))
    top = panels.top_per_region(clean, "contractor").where(F.col("rank") == 1).collect()
    assert {r["contractor"] for r in top} == {"BIG FIRM"}
    assert len(top) == 4
