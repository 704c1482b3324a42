"""Models of expected pay and pay labels, fitted on Spark.

Linear models are solved from sufficient statistics (Gram matrices) aggregated on
Spark, one small p x p system per employer solved inside grouped tasks; trees,
forests, boosted trees, mixtures and k-means use MLlib, which distributes over rows.
"""
