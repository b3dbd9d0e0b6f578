import datetime as dt
import unicodedata

from martforge.operators import registrations

COLS = "consumer_id string, consumer_name string, segment string, email string, city string, registered_on string, child_id string, child_name string, child_birth_date string, feed_file string"
F1, F2 = "landing/cp/consumers_20240106.csv", "landing/cp/consumers_20240113.csv"


def feed(spark, rows):
    return spark.createDataFrame(rows, COLS)


def test_normalize_is_invariant_to_case_spacing_and_accent_form(spark):
    name = "Zoë  de la Cruz"
    variants = [name, name.upper(), "  " + name.lower() + " ", unicodedata.normalize("NFD", name)]
    rows = [(" 7 ", v, " gold", "A@B.TEST ", "ÅSGAR ", "05/07/2023", None, None, None, F1) for v in variants]
    out = registrations.normalize(feed(spark, rows)).collect()
    assert {r.consumer_name for r in out} == {"Zoë De La Cruz"}
    assert {(r.consumer_id, r.segment, r.email, r.city, r.registered_on) for r in out} == {
        (7, "GOLD", "a@b.test", "Åsgar", dt.date(2023, 7, 5))
    }


def test_bad_ids_dates_and_future_births_become_null(spark):
    rows = [
        ("C-1", "a", None, None, None, "2023-02-31", "x9", None, "2030-01-01", F1),
        ("2", "b", None, None, None, "unknown", "21", None, "2030-01-01", F1),
        ("3", "c", None, None, None, "2023-02-28", "31", None, "00/00/0000", F1),
    ]
    out = {r.consumer_name: r for r in registrations.normalize(feed(spark, rows)).collect()}
    assert out["A"].consumer_id is None and out["A"].registered_on is None and out["A"].child_id is None
    assert out["B"].birth_date is None and out["B"].child_id == 21
    assert out["C"].registered_on == dt.date(2023, 2, 28) and out["C"].birth_date is None


def test_latest_profile_uses_latest_file_mode_with_ties_to_shorter(spark):
    rows = [
        ("1", "Ann", "gold", "a@x", "Oslo", "2023-01-01", "11", "k", "2020-01-01", F1),
        ("1", "Ann", "silver", "a@x", "Bergen", "2023-01-01", "11", "k", "2020-01-01", F2),
        ("1", "Anne", "silver", "a@x", "Oslo", "2023-01-01", "12", "k", "2020-01-01", F2),
        ("1", "Anne", None, "a@x", "Bergen", "2023-01-01", "12", "k", "2020-01-01", F2),
        ("1", "Anne", None, "a@x", "Bergen", "2023-01-01", None, None, None, F2),
    ]
    (p,) = registrations.latest_profile(registrations.normalize(feed(spark, rows))).collect()
    assert (p.consumer_name, p.segment, p.city, p.n_children) == ("Anne", "SILVER", "Bergen", 2)
    assert (p.first_seen, p.last_seen) == (dt.date(2024, 1, 6), dt.date(2024, 1, 13))


def test_history_carries_missing_values_and_merges_unchanged_files(spark):
    f3 = "landing/cp/consumers_20240120.csv"
    rows = [
        ("1", "Ann", "gold", "a@x", "Oslo", None, None, None, None, F1),
        ("1", "Ann", None, None, "Oslo", None, None, None, None, F2),
        ("1", "Ann", "silver", "a@x", "Oslo", None, None, None, None, f3),
    ]
    hist = sorted(registrations.dim_history(registrations.normalize(feed(spark, rows))).collect(), key=lambda r: r.valid_from)
    assert [(h.segment, h.valid_from, h.valid_to, h.is_current) for h in hist] == [
        ("GOLD", dt.date(2024, 1, 6), dt.date(2024, 1, 20), False),
        ("SILVER", dt.date(2024, 1, 20), None, True),
    ]


def test_households_follow_links_through_others(spark):
    rows = [
        ("1", "a", None, "x@m", None, None, None, None, None, F1),
        ("2", "b", None, "x@m", None, None, None, None, None, F1),
        ("2", "b", None, "y@m", None, None, None, None, None, F2),
        ("3", "c", None, "Y@M ", None, None, None, None, None, F2),
        ("4", "d", None, None, None, None, None, None, None, F2),
    ]
    normalized = registrations.normalize(feed(spark, rows))
    got = {r.consumer_id: (r.household_id, r.household_size)
           for r in registrations.household_links(normalized, registrations.latest_profile(normalized)).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1)}


def test_duplicates_are_found_across_spellings_and_scripts_but_not_between_strangers(spark):
    # People made up for the test.
    day, other = dt.date(2024, 1, 1), dt.date(2024, 2, 2)
    people = [
        (1, "Ann Lee", "a@x.ie", day),
        (2, "Anne Lee", "a@x.ie", other),
        (3, "Lee, Ann", None, other),
        (4, "Иван Петров", None, day),
        (5, "李 小龙", None, day),
        (6, "Петров Иван", None, day),
        (7, "Ann Li", "a@x.ie", day),
        (8, "Zoë Byrne", "z@x.ie", None),
        (9, "Zoe Byrne", "z@x.ie", None),
        (10, "...", "z@x.ie", day),
        (11, None, "a@x.ie", day),
    ]
    schema = "consumer_id bigint, consumer_name string, email string, registered_on date"
    got = registrations.duplicate_candidates(spark.createDataFrame(people, schema)).collect()
    assert {(r.consumer_id, r.match_group) for r in got} == {(1, 1), (2, 1), (3, 1), (4, 4), (6, 4), (8, 8), (9, 8)}
    assert {r.consumer_id: r.evidence for r in got}[2] == ["email", "registered_on"]
