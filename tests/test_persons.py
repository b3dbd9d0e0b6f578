"""Persons with several registrations, over a few made-up consumers with known answers."""

import datetime as dt

from martforge.operators import registrations
from martforge.plans import persons

DAY = [dt.date(2024, 1, day) for day in range(1, 10)]


def test_attributes_come_from_the_registration_seen_last_and_sales_add_up(spark):
    profile = spark.createDataFrame(
        [
            (1, "Ann Lee", "GOLD", None, "Cork", DAY[2], DAY[3]),
            (2, "Anne Lee", None, "a@x.test", "Galway", DAY[1], DAY[5]),
            (3, "Bo Ray", None, None, None, None, None),
        ],
        "consumer_id long, consumer_name string, segment string, email string, city string, registered_on date, last_seen date",
    )
    matches = spark.createDataFrame([(1, 1), (2, 1)], "consumer_id long, match_group long")
    sold = spark.createDataFrame(
        [("OL", 1, 1, DAY[6], 500), ("SB", 2, 2, DAY[7], -200), ("SB", 3, 9, DAY[7], 50), ("SB", 4, None, DAY[8], 70)],
        "channel string, txn_id long, consumer_id long, txn_date date, amount_cents long",
    )
    view = persons.single_customer_view(profile, persons.person_ids(profile, matches), sold)
    assert {tuple(r) for r in view.collect()} == {
        (1, 2, "Anne Lee", "GOLD", "a@x.test", "Galway", DAY[1], 2, 300, DAY[7]),
        (3, 1, "Bo Ray", None, None, None, None, 0, 0, None),
    }


def test_misheard_letters_match_under_one_email_but_not_under_a_stand_in_for_none(spark):
    people = [(1, "Iska Curen", "i@x.test"), (2, "Iska Curpn", "i@x.test"), (3, "Bo Ray", "i@x.test")]
    people += [(10 + i, name, "none@x.test") for i, name in enumerate(["Al Berg", "Al Berg", "Cy Dorn", "Ed Fisk"])]
    rows = [(*person, dt.date(2024, 1, 1) + dt.timedelta(days=person[0])) for person in people]
    normalized = spark.createDataFrame(rows, "consumer_id long, consumer_name string, email string, registered_on date")
    got = registrations.duplicate_candidates(normalized, most_names=2)
    assert got.count() == 0  # three names share each address
    got = registrations.duplicate_candidates(normalized.where("email = 'i@x.test' OR consumer_id > 11"), most_names=3)
    assert {(r.consumer_id, r.match_group) for r in got.collect()} == {(1, 1), (2, 1)}


def test_rare_names_match_under_an_address_that_many_share_but_common_ones_do_not(spark):
    # People made up for the test: a company's address with two names twice, and 3,000 other people.
    office = [f"{a}{b} Worker" for a in "bcdfg" for b in "aeiou"] + ["Zelda Quill"] * 2 + ["Jon Smith"] * 2
    others = [f"Person {chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}" for i in range(2900)] + ["Jon Smith"] * 100
    rows = [(i, name, "office@x.test" if i < len(office) else None, None) for i, name in enumerate(office + others)]
    normalized = spark.createDataFrame(rows, "consumer_id long, consumer_name string, email string, registered_on date")
    got = registrations.duplicate_candidates(normalized)
    assert {(r.consumer_id, r.match_group, *r.evidence) for r in got.collect()} == {(25, 25, "email"), (26, 25, "email")}


def test_equal_names_of_one_day_match_whoever_else_registered(spark):
    # People made up for the test. All names have the same consonants.
    names = ["Joanne Smith", "Jon Smith", "Jon Smith"]
    rows = [(i, name, None, DAY[0]) for i, name in enumerate(names, 1)] + [(6, "Jon Smith", None, DAY[1])]
    normalized = spark.createDataFrame(rows, "consumer_id long, consumer_name string, email string, registered_on date")
    got = registrations.duplicate_candidates(normalized)
    assert {(r.consumer_id, r.match_group) for r in got.collect()} == {(2, 2), (3, 2)}


def test_joins_of_names_shuffle_however_small_they_look(spark, capsys):
    people = spark.createDataFrame([(1, "ann lee", "a@x.test"), (2, "ann lee", "a@x.test")], "consumer_id long, name_key string, email string")
    links = registrations.links_by_email(people, most_names=20, max_chance=0.05)
    assert [tuple(r) for r in links.collect()] == [(2, 1)]
    links.explain()
    assert "Broadcast" not in capsys.readouterr().out
