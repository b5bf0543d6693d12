"""Small raw contract tables built by the tests, odd rows included."""

import datetime as dt

from outlay.schema import RAW_SCHEMA

D = dt.date


def raw_row(key="A", budget=100.0, completion=D(2020, 1, 1), **over):
    """One raw row with sensible defaults; keyword arguments override fields."""
    row = {
        "contractId": key,
        "description": "Road works",
        "category": "Roads",
        "status": "Completed",
        "budget": budget,
        "amountPaid": 10.0,
        "progress": 100.0,
        "location": {"region": "Region I", "province": "Alpha DEO"},
        "contractor": "ACME BUILDERS",
        "startDate": D(2019, 1, 1),
        "completionDate": completion,
        "infraYear": "2019",
        "programName": "Roads Program",
        "sourceOfFunds": "General Fund",
        "latitude": 10.0,
        "longitude": 120.0,
    }
    row.update(over)
    return tuple(row[f.name] for f in RAW_SCHEMA.fields)


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)
