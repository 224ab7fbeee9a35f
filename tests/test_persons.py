"""Profiles of one person are found as by comparing every pair. All profiles here are made up."""

from __future__ import annotations

import random

from tidewater.operators.persons import same_persons


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def plain(profiles: list[tuple]) -> dict[int, int]:
    tidy = lambda v: v if v is None else v.strip().lower()
    digits = lambda v: "".join(c for c in v or "" if c in "0123456789")
    rows = [(i, tidy(name), tidy(address), digits(phone)[-9:]) for i, name, address, phone in profiles]
    person = {r[0]: r[0] for r in rows}
    links = [
        (i, j)
        for i, name, address, phone in rows
        for j, other, place, number in rows
        if i < j and name is not None and other is not None
        and (address is not None and address == place or len(phone) == 9 and phone == number)
        and edits(name, other) <= 2
    ]
    while any(person[a] != person[b] for a, b in links):
        for a, b in links:
            person[a] = person[b] = min(person[a], person[b])
    return person


def mistyped(name: str, chance: random.Random) -> str:
    for _ in range(chance.randint(0, 3)):
        at = chance.randint(0, len(name))
        name = name[:at] + chance.choice(["", "x", "é", "😀"]) + name[at + chance.randint(0, 1) :]
    return name


def test_persons_equal_brute_force(spark):
    chance = random.Random(3)
    names = ["".join(chance.choice("abc ") for _ in range(chance.randint(0, 14))) for _ in range(60)] + ["", "a", "ab", "z" * 400]
    profiles = []
    for i in range(700):
        name = mistyped(chance.choice(names), chance)
        # A third of the profiles share one address.
        address = chance.choice(["1 Main St.", " 1 MAIN ST. ", None, f"{chance.randint(0, 60)} Side St.", f"{chance.randint(0, 60)} Side St.", ""])
        phone = chance.choice([None, "12345", f"+20 1{chance.randint(0, 90):08}", f"(01) {chance.randint(0, 90):08}", f"{chance.randint(0, 90):08}"])
        profiles.append((i - 50, None if i % 40 == 0 else name.upper() if i % 3 else f"\t{name} ", address, phone))
    found = same_persons(spark.createDataFrame(profiles, "customer_id long, name string, address string, phone_number string")).collect()
    assert len(found) == len(profiles)
    wanted = plain(profiles)
    assert {r["customer_id"]: r["person_id"] for r in found} == wanted and 50 < len(set(wanted.values())) < 650


def test_no_profiles(spark):
    assert same_persons(spark.createDataFrame([], "customer_id long, name string, address string, phone_number string")).count() == 0
