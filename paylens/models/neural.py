"""One-hidden-layer regression network trained with synchronous full-batch Adam.

Each step broadcasts the weights, every partition returns its gradient sums
(Arrow batches through ``mapInPandas``), Spark adds them up per weight, and the driver
takes one Adam step with that one vector.  A hashed
30% of rows is held out for validation; training stops after ``patience`` epochs
without improvement.  Scoring is a column expression pass with the final weights.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _unpack(w: np.ndarray, p: int, h: int):
    i = 0
    w1 = w[i:i + p * h].reshape(p, h); i += p * h
    b1 = w[i:i + h]; i += h
    w2 = w[i:i + h]; i += h
    return w1, b1, w2, w[i]


def _grad_fn(weights_bc, p: int, h: int):
    def run(batches):
        w1, b1, w2, b2 = _unpack(weights_bc.value, p, h)
        g = np.zeros(p * h + 2 * h + 1)
        tr_sse = va_sse = 0.0
        tr_n = va_n = 0
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["x"].to_numpy())
            y = pdf["y"].to_numpy(float)
            val = pdf["is_val"].to_numpy(bool)
            a = x @ w1 + b1
            r = np.maximum(a, 0.0)
            out = r @ w2 + b2
            err = out - y
            va_sse += float(np.sum(err[val] ** 2)); va_n += int(val.sum())
            t = ~val
            if t.any():
                et, xt, at, rt = err[t], x[t], a[t], r[t]
                tr_sse += float(np.sum(et ** 2)); tr_n += int(t.sum())
                d_out = 2 * et
                gw2 = rt.T @ d_out
                gb2 = d_out.sum()
                d_r = np.outer(d_out, w2) * (at > 0)
                gw1 = xt.T @ d_r
                gb1 = d_r.sum(axis=0)
                g += np.concatenate([gw1.ravel(), gb1, gw2, [gb2]])
        yield pd.DataFrame({"i": np.arange(len(g) + 4), "g": np.append(g, [tr_sse, tr_n, va_sse, va_n])})
    return run


def train(df: DataFrame, p: int, hidden: int = 144, epochs: int = 70, lr: float = 0.01,
          patience: int = 10, seed: int = 42):
    """``df`` has ``x`` (array<double> of ``p`` values, standardised), ``y`` (standardised) and ``is_val``.

    Returns (weights, history rows (epoch, train_loss, val_loss), best epoch)."""
    spark = df.sparkSession
    rng = np.random.default_rng(seed)
    w = np.concatenate([rng.normal(0, np.sqrt(2.0 / p), p * hidden), np.zeros(hidden),
                        rng.normal(0, np.sqrt(1.0 / hidden), hidden), [0.0]])
    m = np.zeros_like(w)
    v = np.zeros_like(w)
    b1, b2, eps = 0.9, 0.999, 1e-8
    history, best, best_w, best_epoch, waited = [], np.inf, w.copy(), 0, 0
    data = df.select("x", "y", "is_val")
    for epoch in range(1, epochs + 1):
        bc = spark.sparkContext.broadcast(w)
        sums = data.mapInPandas(_grad_fn(bc, p, hidden), "i int, g double").groupBy("i").agg(F.sum("g")).collect()
        bc.unpersist()
        *g, tr_sse, tr_n, va_sse, va_n = (total for _, total in sorted(sums))
        tr_loss, va_loss = tr_sse / max(tr_n, 1), va_sse / max(va_n, 1)
        history.append((epoch, tr_loss, va_loss))
        if va_loss < best - 1e-12:
            best, best_w, best_epoch, waited = va_loss, w.copy(), epoch, 0
        else:
            waited += 1
            if waited >= patience:
                break
        g = np.array(g) / max(tr_n, 1)
        m = b1 * m + (1 - b1) * g
        v = b2 * v + (1 - b2) * g * g
        w = w - lr * (m / (1 - b1 ** epoch)) / (np.sqrt(v / (1 - b2 ** epoch)) + eps)
    return best_w, history, best_epoch


def predict(df: DataFrame, weights: np.ndarray, p: int, hidden: int = 144) -> DataFrame:
    """Score every row in Arrow batches with the broadcast weights; adds ``y_hat``."""
    bc = df.sparkSession.sparkContext.broadcast(weights)
    schema = df.schema.simpleString()[len("struct<"):-1] + ", y_hat double"

    def score(batches):
        w1, bb1, w2, bb2 = _unpack(bc.value, p, hidden)
        for pdf in batches:
            if pdf.empty:
                yield pdf.assign(y_hat=pd.Series(dtype=float))
                continue
            x = np.stack(pdf["x"].to_numpy())
            yield pdf.assign(y_hat=np.maximum(x @ w1 + bb1, 0.0) @ w2 + bb2)

    return df.mapInPandas(score, schema)
