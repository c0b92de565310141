"""Combinations of circumstances against brute force on small random accidents."""

import itertools
import random
from collections import Counter

import pytest
from feeds import feature, feed_of

from crashflow.plans.circumstances import fatal_circumstances


def person(violations):
    return {"role": None, "gender": None, "violations": violations, "health_status": None, "years_of_driving_experience": None}


def vehicle(people):
    return dict.fromkeys(["year", "brand", "color", "model", "category"]) | {"participants": people}


def random_accident(rnd, number, deadly):
    """The feature and the circumstances it states."""
    some = {name: rnd.choice([None, [], ["a"], ["a", "b", "a"], ["b", None, "é"]]) for name in ("weather", "road_conditions", "nearby")}
    light, category = rnd.choice([None, "dark", "day"]), rnd.choice(["crash", "crash", "fall & slide"])
    driver, walker = rnd.choice([None, ["speed"], ["speed", "alcohol", None]]), rnd.choice([None, [], ["speed"], ["crossing"]])
    vehicles = rnd.choice([None, [None, vehicle(None)], [vehicle([None, person(driver)])]])
    stated = {f"light={light}"} if light else set()
    stated |= {f"category={category}"}
    for name, values in (("weather", some["weather"]), ("road", some["road_conditions"]), ("nearby", some["nearby"])):
        stated |= {f"{name}={v}" for v in values or [] if v}
    inside = driver if vehicles and vehicles[0] else None
    held = [*(inside or []), *(walker or [])]
    stated |= {f"violation={v}" for v in held if v}
    dead = rnd.choice([None, 0, 0, 1, 3]) if deadly else 0
    row = feature(number, light=light, category=category, vehicles=vehicles, participants=[person(walker), None], dead_count=dead, **some)
    return row, stated, (dead or 0) > 0


@pytest.mark.parametrize(("seed", "percent", "deadly"), [(1, 1, True), (2, 10, True), (3, 12, False)])
def test_combinations_equal_brute_force(spark, seed, percent, deadly):
    rnd = random.Random(seed)
    known = [random_accident(rnd, i, deadly) for i in range(150)]
    accidents, fatal = Counter(), Counter()
    for _, stated, died in known:
        for size in range(1, len(stated) + 1):
            for some in itertools.combinations(sorted(stated), size):
                accidents[some] += 1
                fatal[some] += died
    overall = sum(died for *_, died in known) / len(known)
    want = {
        " & ".join(some): (n, fatal[some], fatal[some] / n, fatal[some] / n / overall if overall else None)
        for some, n in accidents.items() if n * 100 >= percent * len(known)
    }
    got = fatal_circumstances(feed_of(spark, [row for row, *_ in known]), percent).collect()
    assert len(got) == len(want) and max(key.count(" & ") for key in want) >= 2
    for key, *numbers in got:
        assert tuple(numbers[:2]) == want[key][:2]
        assert numbers[2:] == [x if x is None else pytest.approx(x) for x in want[key][2:]]


def test_no_accidents_have_no_combinations(spark):
    assert fatal_circumstances(feed_of(spark, [])).collect() == []
    assert fatal_circumstances(feed_of(spark, [feature(1, dead_count=1)])).collect() == []
