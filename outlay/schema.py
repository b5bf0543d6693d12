"""Column layouts of the raw contract table and of the two cleaned relations."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw contract download, in stored order.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("contractId", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("budget", T.DoubleType()),
        T.StructField("amountPaid", T.DoubleType()),
        T.StructField("progress", T.DoubleType()),
        T.StructField(
            "location",
            T.StructType(
                [
                    T.StructField("region", T.StringType()),
                    T.StructField("province", T.StringType()),
                ]
            ),
        ),
        T.StructField("contractor", T.StringType()),
        T.StructField("startDate", T.DateType()),
        T.StructField("completionDate", T.DateType()),
        T.StructField("infraYear", T.StringType()),
        T.StructField("programName", T.StringType()),
        T.StructField("sourceOfFunds", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# Cleaned layout: output name -> raw source column (dotted for struct fields).
CLEAN_SOURCES = {
    "contract_id": "contractId",
    "description": "description",
    "category": "category",
    "status": "status",
    "budget": "budget",
    "amount_paid": "amountPaid",
    "progress": "progress",
    "region": "location.region",
    "province": "location.province",
    "contractor": "contractor",
    "start_date": "startDate",
    "completion_date": "completionDate",
    "infra_year": "infraYear",
    "program_name": "programName",
    "source_of_funds": "sourceOfFunds",
    "latitude": "latitude",
    "longitude": "longitude",
}
CLEAN_COLUMNS = list(CLEAN_SOURCES)

# Columns of the strict table that must never be null.
CORE_COLUMNS = [
    "contract_id",
    "category",
    "status",
    "region",
    "province",
    "contractor",
    "budget",
    "amount_paid",
    "progress",
]

# Placeholders for missing labels in the strict table.
UNKNOWN = "Unknown"
UNKNOWN_UPPER = "UNKNOWN"
UNKNOWN_CONTRACTOR = "UNKNOWN CONTRACTOR"
