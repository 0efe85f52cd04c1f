"""IDs of one person, compared with a union of all matching pairs on random made-up entries."""

import itertools
import random

from starforge.operators.identity import merge_duplicate_ids

COLUMNS = "ID bigint, Name string, Sex string, Year int, Age int"


def expected(rows):
    owner = {r[0]: r[0] for r in rows}

    def top(i):
        while owner[i] != i:
            i = owner[i]
        return i

    for a, b in itertools.combinations(rows, 2):
        if None in a or None in b or not a[1].strip(" ") or a[1].strip(" ").lower() != b[1].strip(" ").lower():
            continue
        if a[2].lower() == b[2].lower() and abs((a[3] - a[4]) - (b[3] - b[4])) <= 1:
            low, high = sorted((top(a[0]), top(b[0])))
            owner[high] = low
    persons = {}
    for i in owner:
        persons.setdefault(top(i), []).append(i)
    return sorted(
        (i, p, len(ids), sum(r[0] == i for r in rows)) for p, ids in persons.items() if len(ids) > 1 for i in ids
    )


def test_ids_of_one_person_are_found_directly_and_through_others(spark):
    pick = random.Random(5)
    rows = [
        (pick.randint(1, 60), pick.choice(["Ada", " ada ", "Bo", "Cy", "Di", "Ed", " ", None]) , pick.choice(["F", "f", "M", None]),
         pick.choice([2000, 2004, 2008, None]), pick.choice([15, 20, 25, 30, 35, 40, 61, None]))
        for _ in range(90)
    ]
    got = sorted(tuple(r) for r in merge_duplicate_ids(spark.createDataFrame(rows, COLUMNS)).collect())
    assert got == expected(rows)
    assert len({r[1] for r in got}) > 1


def test_entries_without_matches_or_rows(spark):
    alone = [(1, "Ada", "F", 2000, 20), (1, "Ada", "F", 2004, 24), (2, "Ada", "F", 2000, 22), (3, None, "F", 2000, 20)]
    assert merge_duplicate_ids(spark.createDataFrame(alone, COLUMNS)).count() == 0
    assert merge_duplicate_ids(spark.createDataFrame([], COLUMNS)).count() == 0
