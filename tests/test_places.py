"""Matching of doctors and places against the classic procedure, one application at a time."""

import random

import pytest

from rulebatch.plans.places import match_places

ORDER = ["near", "big", "far"]


def plain_matching(doctors, room):
    """``doctors``: run -> (visits, wanted place)."""
    value = lambda place, run: ((-doctors[run][0] if place == "big" else doctors[run][0]), run)
    lists = {run: [wanted] * (wanted in ORDER) + [p for p in ORDER if p != wanted] for run, (_, wanted) in doctors.items()}
    held, free = {place: [] for place in ORDER}, list(doctors)
    while free:
        run = free.pop()
        if not lists[run]:
            continue
        place = lists[run].pop(0)
        held[place] = sorted([*held[place], run], key=lambda r: value(place, r))
        free += held[place][room[place] :]
        held[place] = held[place][: room[place]]
    return {run: place for place, runs in held.items() for run in runs}


@pytest.mark.parametrize("count,room", [(60, (15, 30, 7)), (60, (0, 70, 1)), (7, (1, 1, 1)), (0, (1, 1, 1))])
def test_same_outcome(spark, count, room):
    rng = random.Random(count)
    doctors = {run: (rng.randrange(8), rng.choice([*ORDER, "near", None])) for run in rng.sample(range(1000), count)}
    room = dict(zip(ORDER, room))
    rows = [(run, visits, wanted) for run, (visits, wanted) in doctors.items()]
    frame = spark.createDataFrame(rows, "med_run long, total_aten_medicas long, pedida string")
    got = match_places(frame, room, ORDER, frozenset({"big"})).collect()
    want = plain_matching(doctors, room)
    assert {r.med_run: r.destinacion for r in got} == {run: want.get(run) for run in doctors}
