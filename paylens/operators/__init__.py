"""DataFrame operators: reductions, cleaning, benchmarks, reports, joins and statistics."""
