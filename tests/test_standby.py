"""Waiting posts against the greedy choice made one post at a time."""

import heapq
import random

import pytest

from sirenflow.plans import standby
from sirenflow.plans.incidents import kept_incidents


def greedy(cover, weights):
    """(post, added) in the order of choice; cover maps posts to places."""
    left, found = dict(weights), []
    while True:
        added, post = max(((sum(left.get(p, 0) for p in places), -post) for post, places in cover.items()), default=(0, 0))
        if not added:
            return found
        found.append((-post, added))
        for place in cover[-post]:
            left.pop(place, None)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_rounds_equal_one_choice_at_a_time(spark, seed):
    pick = random.Random(seed)
    weights = {place: pick.randint(0, 3) for place in range(120)}
    cover = {post: {(post * 5 + pick.randint(0, 14)) % 120 for _ in range(8)} for post in range(25)}
    rows = spark.createDataFrame([(place, weights[place], post) for post, places in cover.items() for place in places], "place long, weight long, post long")
    found = [tuple(r) for r in standby.ranked_by_new_cover(rows).collect()]
    assert sorted(found, key=lambda r: (-r[1], r[0])) == greedy(cover, weights)
    assert standby.ranked_by_new_cover(rows.limit(0)).count() == 0
