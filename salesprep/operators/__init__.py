"""DataFrame operators: profiling, cleaning, audit, returns, pricing, reports, analytics."""
