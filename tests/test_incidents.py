"""Alerts merged into incidents equal a plain walk through each vessel's alerts, whatever the chunk length."""

import random

import pytest

from wakewatch.operators.alerts import ALERT_PAIRS, alert_incidents
from wakewatch.schema import ALERT_SCHEMA


@pytest.mark.parametrize("chunk_seconds", [5000, 10**9])
def test_incidents_join_linked_alerts(spark, chunk_seconds):
    rng = random.Random(3)
    # Made-up alerts, some longer than the limit, some of a lost id, some starting at the same time.
    alerts = []
    for k in range(300):
        start = 500 * rng.randrange(1600)
        alerts.append((rng.choice(list(ALERT_PAIRS)), rng.randrange(4), start, k, 48.0 + k, -4.0, start + rng.choice([0, 900, 9000, 21600, 21601]), k, 0.0, 0.0))
    expected = []
    for kind, mmsi, start, k, lat, lon, end, *_ in sorted(alerts, key=lambda a: (a[1], a[2], a[3], a[0])):
        if mmsi == 0 or end - start > 21600:
            continue
        if expected and expected[-1][0] == mmsi and start - expected[-1][2] <= 3600:
            last = expected[-1]
            last[2], last[3], last[4] = max(last[2], end), last[3] + 1, last[4] | {kind}
        else:
            expected.append([mmsi, start, end, 1, {kind}, lat, lon])
    got = alert_incidents(spark.createDataFrame(alerts, ALERT_SCHEMA), chunk_seconds=chunk_seconds).collect()
    assert len(expected) > 20
    assert sorted(map(tuple, got)) == [(*e[:4], ",".join(sorted(e[4])), *e[5:]) for e in expected]
