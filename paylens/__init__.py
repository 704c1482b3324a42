"""paylens: pay-equity analytics on Spark.

Cleans payroll exports, reduces them to current employees, converts pay to a
full-time package (optionally adjusted for cost of living), benchmarks each
employee against peers or fitted models, labels under / fair / over pay and
reports gaps between groups.  Every job is a DataFrame plan; only bounded
summaries (per-group statistics, p x p matrices, model weights) ever leave
the executors.
"""

__all__ = ["session"]
