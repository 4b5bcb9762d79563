"""Serving manual run requests in order: consumption of files, stops at failures, rejections."""

import random

from wastetrail.plans import manual
from wastetrail.plans.manual import RESPONSES, serve_requests

from .deployment import csv_text, event, tenant, ts, write_deployment

# Made-up tenants: enabled flag, runs that succeed before the walk stops, outcome from then on.
WALKS = {
    "alpha": (True, 2, "no data"),
    "beta": (True, 0, "failed"),
    "gamma": (False, 0, "no data"),
    "delta": (True, 1, "failed"),
    "epsilon": (True, 4, "failed"),
    "zeta": (True, 9, "failed"),
    "eta": (True, 5, "no data"),
}


def _served(spark, folder, *requests):
    """Serve requests 1, 2, ..., each a list of tenants: answers, and each tenant's files in the order of their runs."""
    runs = [((rid, run), rid, run, t, *WALKS.get(t, (False, 0, "disabled")))
            for rid, tenants in enumerate(requests, 1) for run, t in enumerate(tenants, 1)]
    served = serve_requests(spark.createDataFrame(
        runs, "seq struct<request: int, run: int>, request_id int, run int, tenant string, enabled boolean, "
              "successes int, stop string"), folder).orderBy("seq").collect()
    return ([(r.request_id, r.run, r.tenant, RESPONSES[r.outcome]) for r in served],
            [(r.tenant, r.rank) for r in served if r.outcome in ("success", "failed")])


def test_requests_consume_files_and_stop_at_failures(spark, scratch):
    answers, consumed = _served(spark, scratch, ["alpha", "gamma"], [], ["alpha", "beta", "delta"], ["alpha", "delta"],
                                ["delta", "alpha"], ["omega"])
    assert answers == [
        (1, 1, "alpha", "success"),
        (1, 2, "gamma", "Customer is not enabled."),
        (3, 1, "alpha", "success"),
        (3, 2, "beta", "Ajo epäonnistui"),
        (4, 1, "alpha", "No data in source container."),
        (4, 2, "delta", "success"),
        (5, 1, "delta", "Ajo epäonnistui"),
        (6, 1, "omega", "Customer is not enabled."),
    ]
    assert consumed == [("alpha", 1), ("alpha", 2), ("beta", 1), ("delta", 1), ("delta", 2)]


def test_requests_equal_a_walk_through_them(spark, scratch):
    """Many requests whose failures depend on each other, against serving one run after the other."""
    names = random.Random(5)
    requests = [names.sample(sorted(WALKS), names.randint(1, 5)) for _ in range(40)]
    used, expected = dict.fromkeys(WALKS, 0), []
    for rid, tenants in enumerate(requests, 1):
        for run, t in enumerate(tenants, 1):
            enabled, successes, stop = WALKS[t]
            outcome = "disabled" if not enabled else "success" if used[t] < successes else stop
            used[t] += 1
            expected.append((rid, run, t, RESPONSES[outcome]))
            if outcome == "failed":
                break
    assert _served(spark, scratch, *requests)[0] == expected


def test_runs_build_on_what_others_left(spark, scratch):
    good = lambda *keys, **values: csv_text([event(k, **values) for k in keys]).encode()
    files = [(f"Rajapinta/a/{i}.csv", ts(i), good("K0", f"K{i}")) for i in range(1, 5)]
    files += [("Rajapinta/b/x.csv", ts(1), good("K1")), ("Rajapinta/c/off.csv", ts(1), good("K1"))]
    folder = write_deployment(
        spark, scratch, [tenant("a", [100]), tenant("b", [100], fmt="xml"), tenant("c", [100], enabled=False)], files,
        requests=[(1, ts(2), "a, b,c"), (2, ts(1), " A,c"), (3, ts(3), ",")])
    answers = sorted(map(tuple, manual.manual_run(spark, folder).collect()), key=str)
    assert answers == [
        (1, 1, "a", "success", 200), (1, 2, "b", "Ajo epäonnistui", 200), (2, 1, "a", "success", 200),
        (2, 2, "c", "Customer is not enabled.", 200), (3, None, None, None, 400)]
    got = {tuple(r)[:3]: tuple(r)[3:] for r in manual.manual_run_between_daily_runs(spark, folder).collect()}
    assert got == {
        (1, None, "a"): ("success", "Rajapinta/a/4.csv", 2, 2), (1, None, "b"): ("failed", "Rajapinta/b/x.csv", 1, 1),
        (1, None, "c"): ("disabled", "Rajapinta/c/off.csv", 0, 0),
        (2, 2, "a"): ("success", "Rajapinta/a/3.csv", 2, 1), (2, 2, "c"): ("disabled", "Rajapinta/c/off.csv", 0, 0),
        (2, 1, "a"): ("success", "Rajapinta/a/2.csv", 2, 1), (2, 1, "b"): ("failed", "Rajapinta/b/x.csv", 1, 0),
        (3, None, "a"): ("success", "Rajapinta/a/1.csv", 2, 1), (3, None, "b"): ("failed", "Rajapinta/b/x.csv", 1, 0),
        (3, None, "c"): ("disabled", "Rajapinta/c/off.csv", 0, 0)}
