"""Duplicate accounts: compared with a plain version over all pairs, and on names that very many share."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter

import pytest

import edge_fixture as fx
from orderlens.operators import duplicates


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same:] == b[same + 1:] or len(a) == len(b) and a[same + 1:] == b[same + 1:])


def plain_odds(accounts: list) -> dict:
    total = len(accounts)
    names, cities, days = (Counter(a[i] for a in accounts) for i in (1, 2, 3))
    words = Counter(word for a in accounts for word in a[1].split(" "))
    found = {}
    for a, b in itertools.combinations(sorted(accounts), 2):
        if a[1] == b[1]:
            expected = total * math.prod(words[word] / total for word in a[1].split(" "))
            odds = 0.9 / max(names[a[1]] - 2, expected)
        elif min(len(a[1]), len(b[1])) > 3 and one_edit_apart(a[1], b[1]):
            odds = 0.05 / (min(names[a[1]], names[b[1]]) - 0.5)
        else:
            continue
        for i, agree, count in ((2, 0.7, cities), (3, 0.2, days)):
            if a[i] is not None and b[i] is not None:
                odds *= agree * total / count[a[i]] if a[i] == b[i] else 1 - agree
        found[a[0], b[0]] = odds
    return found


def test_every_pair_with_high_odds_is_found(spark):
    draw = random.Random(5)  # made-up people for the test
    first, last = ["anna", "anne", "bo", "carl", "karl"], ["berg", "borg", "holm", "lind", "lindh", "de la mar"]
    accounts = [(n, f"{draw.choice(first)} {draw.choice(last)}", draw.choice(["x", "y", "z", None]),
                 draw.choice([None, *(dt.date(2024, 1, d) for d in range(1, 29))])) for n in range(300)]
    accounts += [(900, "ida quist van der velde", "x", None), (901, "ida quist van der velde", "y", dt.date(2024, 1, 1)),
                 (902, "ida qvist van der velde", "x", None)]
    table = spark.createDataFrame(accounts, "customer_id long, name string, city string, day date")
    expected = {pair: odds for pair, odds in plain_odds(accounts).items() if odds >= 0.05}
    found = duplicates.probable_pairs(table, len(accounts), 0.05).collect()
    assert len(found) == len(expected) > 20
    for r in found:
        assert r.odds == pytest.approx(expected[r.customer_id_a, r.customer_id_b])


def test_duplicates_stand_out_from_very_common_names(spark):
    day = dt.date(2024, 5, 1)
    people = [(n, "Jo Common", "Town", "S", day) for n in range(20_000)]  # made-up accounts that one form filled in
    people += [(30_000 + n, f"Person{n:04} Name{n * 7:05}", f"City{n % 40}", "S", day - dt.timedelta(n % 300)) for n in range(2_000)]
    people += [(40_000, " PERSON0005  Name00035", "City5", None, None), (40_001, None, "City5", None, None),
               (40_002, None, "City5", None, None), (40_003, "", "City5", None, day), (40_004, "", "City5", None, day)]
    found = duplicates.possible_duplicate_customers(fx.build(spark, customers=people)).collect()
    assert [(r.customer_id_a, r.customer_id_b, r.same_name, r.same_city, r.days_apart) for r in found
            if r.same_name] == [(30_005, 40_000, True, True, None)]
    assert all(r.customer_id_a >= 30_000 for r in found)


def test_no_accounts_give_no_pairs(spark):
    shop = fx.build(spark, customers=[(1, None, None, None, None)])
    assert duplicates.possible_duplicate_customers(shop).collect() == []


def test_accounts_get_only_keys_that_can_show_a_duplicate(spark):
    columns = "customer_id long, name string, city string, day date, name_odds double, city_odds double, day_odds double"
    day = dt.date(2024, 5, 1)
    rows = spark.createDataFrame([(1, "rare", "york", day, 3.0, 5.0, 5.0), (2, "usual", "york", day, 0.4, 5.0, 2.0),
                                  (3, "common", "york", day, 0.01, 5.0, 5.0), (4, "usual", None, day, 0.4, None, 2.0)], columns)

    def keys(**how):
        return Counter(row.customer_id for row in duplicates.with_rare_keys(rows, 1.0, **how).collect())
    assert keys() == {1: 4, 2: 2}
    assert keys(fewest=True) == {1: 1, 2: 1}
