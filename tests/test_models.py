"""Learned analyses: held-out accuracy and calibration, stable segments, forecast error."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from settlewise import jobs
from settlewise.warehouse_inputs import Inputs
from tests.conftest import scale


def auc(labels, scores) -> float:
    ranks = pd.Series(scores).rank().values
    y = pd.Series(labels).values
    pos = y.sum()
    neg = len(y) - pos
    return float((ranks[y == 1].sum() - pos * (pos + 1) / 2) / (pos * neg))


@pytest.fixture(scope="module")
def loc():
    return scale("sf0.01")


def test_kmeans_segments_every_shop_once_and_repeatably(spark, loc):
    first = jobs.shop_kmeans_segments(spark, loc).toPandas()
    second = jobs.shop_kmeans_segments(spark, loc).toPandas()
    assert first["shop_id"].is_unique
    assert set(first["segment"]) <= set(range(4)) and first["segment"].nunique() > 1
    assert (first["segment"].values == second["segment"].values).all()
    assert len(first) == jobs.settlement_quality(spark, loc).count()
