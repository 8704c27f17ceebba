"""Weather sources compared, and keyed documents read, against plain Python."""

import datetime as dt
import json
import math
import random

import pandas as pd
import pytest

from solarfleet.operators.source_comparison import compare_weather_sources
from solarfleet.schemas import MEASURES

VALUES = ", ".join(f"{m} double" for m in MEASURES)


def test_differences_equal_plain_python(spark):
    """Made-up readings with repeats, late corrections, ties, fill values and NULLs."""
    chance = random.Random(4)
    start = dt.datetime(2023, 3, 1)

    def rows(stamps):
        return [(chance.randint(1, 3), start + dt.timedelta(hours=chance.randrange(30)), *(chance.choice([None, -999.0, 0.0, chance.random() * 900]) for _ in MEASURES),
                 start + dt.timedelta(days=chance.randint(40, 43)), *([n] if stamps == 2 else [])) for n in range(150)]

    landed, power, meteo = rows(1), rows(2), rows(2)
    latest = {"landed": {}, "power": {}, "meteo": {}}
    for row in landed:
        at, mine = row[7], latest["landed"].get(row[:2])
        if mine is None or at > mine[0]:
            latest["landed"][row[:2]] = (at, row[2:7])
        elif at == mine[0]:
            latest["landed"][row[:2]] = (at, tuple(max((x for x in pair if x is not None), default=None) for pair in zip(mine[1], row[2:7])))
    for name, table in (("power", power), ("meteo", meteo)):
        for row in sorted(table, key=lambda r: r[7:]):
            latest[name][row[:2]] = (row[7], row[2:7])
    want = {}
    for a, b in (("landed", "power"), ("landed", "meteo"), ("power", "meteo")):
        for key in latest[a].keys() & latest[b].keys():
            for measure, x, y in zip(MEASURES, latest[a][key][1], latest[b][key][1]):
                if x not in (None, -999.0) and y not in (None, -999.0):
                    want.setdefault((key[0], a, b, measure), []).append(y - x)
    payload = f"site_id long, ts timestamp, {VALUES}, received_at timestamp, payload_id long"
    got = compare_weather_sources(spark.createDataFrame(landed + landed[:20], f"site_id long, ts timestamp, {VALUES}, loaded_at timestamp"),
                                  spark.createDataFrame(power, payload), spark.createDataFrame(meteo, payload)).collect()
    assert {tuple(r[:4]): r.readings for r in got} == {k: len(v) for k, v in want.items()}
    for r in got:
        away = want[tuple(r[:4])]
        assert r.mean_difference == pytest.approx(sum(away) / len(away), abs=1e-6)
        assert r.rmse == pytest.approx(math.sqrt(sum(x * x for x in away) / len(away))) and r.rmse >= abs(r.mean_difference)
