"""outlay: public-works contract spending analytics on Apache Spark.

The library profiles a raw contract table, cleans it two ways (a strict,
deduplicated row-level table and a light view for summaries), gates and
publishes the strict table, builds spending summaries, and answers dashboard
drill-down filters.  Every operator is a plain ``DataFrame -> DataFrame``
function built from Spark's own expressions, so Catalyst plans, prunes and
pushes down the whole job.

Subpackages:

``functions``  column expressions shared by the operators (trimming, casing,
               rounding, year parsing).
``sources``    readers and writers, including the versioned publish step.
``operators``  profiling, cleaning, quality gates, summaries, drill-down,
               estimates and contractor groups.
``plans``      end-to-end jobs over a folder of tables, one per query.
``streaming``  Structured Streaming versions of the clean and drill-down jobs.
"""

__version__ = "0.1.0"
