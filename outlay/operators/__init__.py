"""DataFrame operators: profiling, cleaning, quality gates, summaries and drill-down."""
