"""Selected features, attributions and the neural model on small made-up rows with known answers."""

from __future__ import annotations

import numpy as np

from paylens.models import neural

STAFF = "employer_id long, payroll_number string, division string, category string, career_level string, team string, company_tenure double"


def test_network_learns_a_bend(spark):
    x = np.random.default_rng(5).normal(size=(600, 2))
    y = np.abs(x[:, 0]) - 0.5 * x[:, 1]
    rows = [([float(a), float(b)], float(c), i % 4 == 0) for i, ((a, b), c) in enumerate(zip(x, y, strict=True))]
    df = spark.createDataFrame(rows, "x array<double>, y double, is_val boolean").repartition(3).cache()
    weights, history, best = neural.train(df, 2, hidden=16, epochs=40, lr=0.05)
    held_out = neural.predict(df, weights, 2, hidden=16).where("is_val").toPandas()
    error = np.mean((held_out.y_hat - held_out.y) ** 2)
    assert np.isclose(error, history[best - 1][2]) and error < 0.1 * np.var(y)
