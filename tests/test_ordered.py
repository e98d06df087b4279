"""Places and running values over parts, with a group and a table that span many of them."""

import random

import pytest

from vidpulse.operators.ordered import numbered, running_max, running_sum


@pytest.fixture(scope="module")
def rows(spark):
    dice = random.Random(3)
    made = [(1 if i % 3 else i, None if i % 50 == 0 else i, dice.randrange(10_000)) for i in range(3000)]
    dice.shuffle(made)
    return spark.createDataFrame(made, "team long, at long, value long").repartition(5), made


def test_places_in_a_large_group(rows):
    df, made = rows
    # Rows without "at" are equal in order, so only the set of their places is certain.
    found = numbered(df, "team", ["at"]).collect()
    assert sorted((row["team"], row["position"]) for row in found) == sorted(
        (team, i) for team in {row[0] for row in made} for i in range(sum(row[0] == team for row in made)))
    teams = {}
    for team, at, _ in sorted(made, key=lambda row: (row[0], -1 if row[1] is None else row[1])):
        teams.setdefault(team, []).append(at)
    assert all(teams[row["team"]][row["position"]] == row["at"] for row in found)
    assert numbered(df.limit(0), "team", ["at"]).count() == 0


def test_highest_value_before_each_row(rows):
    df, made = rows
    found = {(row["at"], row["team"]): row["before"] for row in running_max(df.where("at is not null"), "value", ["at"], "before").collect()}
    highest = None
    for team, at, value in sorted((row for row in made if row[1] is not None), key=lambda row: row[1]):
        assert found[at, team] == highest
        highest = value if highest is None else max(highest, value)


def test_sum_before_each_row_of_a_group(rows):
    df, made = rows
    found = {(row["at"], row["team"]): row["before"] for row in running_sum(df.where("at is not null"), "value", ["at"], ["team"], "before").collect()}
    sums = {}
    for team, at, value in sorted((row for row in made if row[1] is not None), key=lambda row: row[1]):
        assert found[at, team] == sums.get(team, 0)
        sums[team] = sums.get(team, 0) + value
