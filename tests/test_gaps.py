"""Holes in the load feed are filled better than by straight lines, with honest bands."""

import datetime as dt
import os

import numpy as np

from gridspark.operators.smoothing import smooth
from gridspark.plans import gaps, ingest

BASE = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def series(spark, values):
    rows = [(BASE + dt.timedelta(minutes=5 * i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "bucket timestamp, load_mw double")


def test_planted_holes(spark, data_root):
    true = [r.load_mw for r in ingest.resample_load_5min(spark, os.path.join(data_root, "sf0.01")).orderBy("bucket").collect()]
    chance, holes = np.random.default_rng(1), set()
    known = [i for i, v in enumerate(true) if v is not None]
    while len(holes) < 220:
        start = int(chance.integers(1, len(true)))
        holes |= set(range(start, start + int(chance.integers(1, 13)))) & set(known[1:-1])
    got = gaps.fill_gaps(series(spark, [None if i in holes else v for i, v in enumerate(true)])).orderBy("bucket").collect()
    left = [i for i in known if i not in holes]
    straight = np.interp(range(len(true)), left, [true[i] for i in left])
    assert np.mean([abs(got[i].estimate_mw - true[i]) for i in holes]) < np.mean([abs(straight[i] - true[i]) for i in holes])
    assert 0.85 <= np.mean([got[i].low_mw <= true[i] <= got[i].high_mw for i in holes]) <= 0.99
    assert len(got) == len(true) and all(r.low_mw <= r.estimate_mw <= r.high_mw for r in got)
    assert all(got[i].observed_mw == got[i].estimate_mw == got[i].low_mw == true[i] for i in left)


def test_hole_of_several_days_and_few_values(spark):
    values = [100.0 + i % 3 for i in range(20)] + [None] * 1000 + [100.0 + i % 3 for i in range(20)]
    got = gaps.fill_gaps(series(spark, values)).collect()
    assert len(got) == len(values) and all(r.low_mw <= r.estimate_mw <= r.high_mw for r in got)
    few = gaps.fill_gaps(series(spark, [1.0] * 23 + [None, None])).collect()
    assert sum(r.estimate_mw is None for r in few) == 2
    assert gaps.fill_gaps(series(spark, [])).count() == 0


def test_smoothing_equals_solving_all_at_once():
    """Against the joint normal distribution of all values for the chosen drift."""
    chance = np.random.default_rng(2)
    at, level = np.cumsum(chance.integers(1, 4, 40)), None
    level = np.sin(at / 9.0) * 50
    values = level + chance.normal(size=40)
    values[[5, 6, 7, 20]] = np.nan
    mean, error = smooth(at, values)
    known = ~np.isnan(values)
    t = (at - at[0]).astype(float)
    low, high = np.minimum.outer(t, t), np.maximum.outer(t, t)
    from gridspark.operators.smoothing import DRIFTS
    fits = []
    for drift in DRIFTS:
        joint = 1e6 * (1 + np.outer(t, t)) + drift * (low ** 2 * high / 2 - low ** 3 / 6)
        unit, centre = values[known].std(), values[known].mean()
        pull = joint[:, known] @ np.linalg.inv(joint[np.ix_(known, known)] + np.eye(known.sum()))
        fits.append(np.abs(pull @ ((values[known] - centre) / unit) * unit + centre - mean).max())
    assert min(fits) < 1e-3 and (error > 0).all()
