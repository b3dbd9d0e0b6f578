"""Cleaning, profiles, history and household grouping of the consumer registration feed.

The feed is a series of weekly export files; a consumer may appear in many files, with
several rows per file (one per child) whose text can differ. The per-file choice of each
attribute (most frequent cleaned value, ties to the shorter then smaller text) is computed
once by ``file_choices`` and drives the current profile, the slowly changing history and
the registration dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions.text import (
    clean_id,
    clean_lower,
    clean_name,
    clean_upper,
    date_in_name,
    parse_day,
    strip_accents,
)
from martforge.operators.components import connected_components
from martforge.workspace import cut_lineage

PROFILE_TEXT = ["consumer_name", "segment", "email", "city"]
PROFILE_ATTRS = PROFILE_TEXT + ["registered_on"]


def normalize(feed: DataFrame) -> DataFrame:
    """Clean and type every feed row, repeats kept."""
    file_date = date_in_name(F.col("feed_file"))
    birth = parse_day(F.col("child_birth_date"))
    return feed.select(
        clean_id(F.col("consumer_id")).alias("consumer_id"),
        clean_name(F.col("consumer_name")).alias("consumer_name"),
        clean_upper(F.col("segment")).alias("segment"),
        clean_lower(F.col("email")).alias("email"),
        clean_name(F.col("city")).alias("city"),
        parse_day(F.col("registered_on")).alias("registered_on"),
        clean_id(F.col("child_id")).alias("child_id"),
        clean_name(F.col("child_name")).alias("child_name"),
        F.when(birth <= file_date, birth).alias("birth_date"),
        F.col("feed_file"),
        file_date.alias("file_date"),
    )


def modal_values(rows: DataFrame, keys: list[str], attrs: dict) -> DataFrame:
    """Per key group, each attribute's most frequent non-NULL text (ties to the shorter,
    then smaller text) and its number of distinct values (``n_<attr>``). Groups without any
    value stay, with NULLs.

    Attributes are unpivoted so one aggregation counts every (attribute, value); partial
    aggregation runs before each shuffle, so a key with a huge number of rows never reaches
    one task as raw rows.
    """
    names = list(attrs)
    long = rows.select(
        *keys,
        F.explode(
            F.array(*[F.struct(F.lit(a).alias("attr"), attrs[a].cast("string").alias("value")) for a in names])
        ).alias("kv"),
    ).select(*keys, "kv.attr", "kv.value")
    counted = long.groupBy(*keys, "attr", "value").agg(F.count(F.lit(1)).alias("n"))
    rank = F.struct(F.col("value").isNull(), -F.col("n"), F.length("value"), F.col("value"))
    chosen = counted.groupBy(*keys, "attr").agg(
        F.min_by("value", rank).alias("choice"), F.count("value").alias("n_values")
    )
    return chosen.groupBy(*keys).agg(
        *[F.max(F.when(F.col("attr") == a, F.col("choice"))).alias(a) for a in names],
        *[F.max(F.when(F.col("attr") == a, F.col("n_values"))).alias(f"n_{a}") for a in names],
    )


def file_choices(normalized: DataFrame) -> DataFrame:
    """One row per (consumer_id, file_date): the chosen attributes of that file and its
    number of distinct children (see ``modal_values`` for the choice rule)."""
    rows = normalized.where(F.col("consumer_id").isNotNull())
    attrs = {a: F.col(a) for a in PROFILE_TEXT}
    attrs["registered_on"] = F.col("registered_on").cast("string")
    attrs["child_id"] = F.col("child_id").cast("string")
    chosen = modal_values(rows, ["consumer_id", "file_date"], attrs)
    return chosen.select(
        "consumer_id",
        "file_date",
        *PROFILE_TEXT,
        F.col("registered_on").cast("date").alias("registered_on"),
        F.col("n_child_id").alias("n_children"),
    )


def latest_profile(normalized: DataFrame) -> DataFrame:
    """Each consumer's current profile, from the latest file that holds the consumer."""
    choices = file_choices(normalized)
    packed = choices.select(
        "consumer_id",
        "file_date",
        F.struct("file_date", *PROFILE_ATTRS, "n_children").alias("p"),
    )
    latest = packed.groupBy("consumer_id").agg(
        F.max_by("p", "file_date").alias("p"),
        F.min("file_date").alias("first_seen"),
        F.max("file_date").alias("last_seen"),
    )
    return latest.select(
        "consumer_id",
        *[F.col(f"p.{a}").alias(a) for a in PROFILE_ATTRS],
        F.col("p.n_children").alias("n_children"),
        "first_seen",
        "last_seen",
    )


HISTORY_ATTRS = ["segment", "city", "email"]


def dim_history(normalized: DataFrame) -> DataFrame:
    """Slowly changing history of tier, city and e-mail: one row per version.

    A file with no value for an attribute carries the previous file's value forward;
    consecutive files with the same (segment, city, email) form one version. The window
    is per consumer over its files only, so its size is bounded by the number of files.
    """
    choices = file_choices(normalized).select("consumer_id", "file_date", *HISTORY_ATTRS)
    return versions_from_choices(choices)


def versions_from_choices(choices: DataFrame) -> DataFrame:
    by_file = Window.partitionBy("consumer_id").orderBy("file_date")
    filled = choices.select(
        "consumer_id",
        "file_date",
        *[
            F.last(a, ignorenulls=True).over(by_file.rowsBetween(Window.unboundedPreceding, 0)).alias(a)
            for a in HISTORY_ATTRS
        ],
    )
    prev = [F.lag(a).over(by_file) for a in HISTORY_ATTRS]
    same = F.lit(True)
    for a, p in zip(HISTORY_ATTRS, prev):
        same = same & F.col(a).eqNullSafe(p)
    first = F.row_number().over(by_file) == 1
    flagged = filled.select(
        "*", F.when(first | ~same, 1).otherwise(0).alias("starts")
    ).select("*", F.sum("starts").over(by_file.rowsBetween(Window.unboundedPreceding, 0)).alias("version"))
    versions = flagged.groupBy("consumer_id", "version").agg(
        *[F.first(a).alias(a) for a in HISTORY_ATTRS], F.min("file_date").alias("valid_from")
    )
    by_version = Window.partitionBy("consumer_id").orderBy("valid_from")
    return versions.select(
        "consumer_id",
        *HISTORY_ATTRS,
        "valid_from",
        F.lead("valid_from").over(by_version).alias("valid_to"),
    ).select("*", F.col("valid_to").isNull().alias("is_current"))


def merge_history(history: DataFrame, new_choices: DataFrame) -> DataFrame:
    """Merge the per-consumer choices of one newer feed file into a stored history.

    Consumers whose carried-forward attributes change get their current version closed at
    the new file date and a new current version; unchanged consumers keep their versions.
    """
    current = history.where(F.col("is_current")).select(
        "consumer_id", *[F.col(a).alias(f"old_{a}") for a in HISTORY_ATTRS]
    )
    incoming = new_choices.select("consumer_id", "file_date", *HISTORY_ATTRS).join(current, "consumer_id", "left")
    filled = incoming.select(
        "consumer_id",
        "file_date",
        *[F.coalesce(F.col(a), F.col(f"old_{a}")).alias(a) for a in HISTORY_ATTRS],
        *[F.col(f"old_{a}") for a in HISTORY_ATTRS],
    )
    known = current.select("consumer_id", F.lit(True).alias("known"))
    filled = filled.join(known, "consumer_id", "left")
    changed = ~F.coalesce(F.col("known"), F.lit(False))
    for a in HISTORY_ATTRS:
        changed = changed | ~F.col(a).eqNullSafe(F.col(f"old_{a}"))
    changes = filled.where(changed)
    closing = changes.select("consumer_id", F.col("file_date").alias("close_at"))
    updated = history.join(closing, "consumer_id", "left").select(
        "consumer_id",
        *HISTORY_ATTRS,
        "valid_from",
        F.when(F.col("is_current") & F.col("close_at").isNotNull(), F.col("close_at"))
        .otherwise(F.col("valid_to"))
        .alias("valid_to"),
    )
    opened = changes.select(
        "consumer_id", *HISTORY_ATTRS, F.col("file_date").alias("valid_from"), F.lit(None).cast("date").alias("valid_to")
    )
    return updated.unionByName(opened).select("*", F.col("valid_to").isNull().alias("is_current"))


def validate_registrations(feed: DataFrame) -> DataFrame:
    """Every feed row, as it came, with the first reason it fails validation (NULL when it passes).

    The checks, in order: consumer_id, registered_on, child_id, birth_date.
    """
    child = clean_id(F.col("child_id"))
    birth = parse_day(F.col("child_birth_date"))
    born = F.coalesce(birth <= date_in_name(F.col("feed_file")), F.lit(False))
    reason = (
        F.when(clean_id(F.col("consumer_id")).isNull(), F.lit("consumer_id"))
        .when(parse_day(F.col("registered_on")).isNull(), F.lit("registered_on"))
        .when(F.col("child_id").isNotNull() & child.isNull(), F.lit("child_id"))
        .when(child.isNotNull() & ~born, F.lit("birth_date"))
    )
    return feed.withColumn("reason", reason)


def household_links(normalized: DataFrame, consumers: DataFrame) -> DataFrame:
    """Group consumers linked, directly or through others, by a shared cleaned e-mail.

    Each consumer is linked to the smallest id that uses the same e-mail, which gives fewer
    links than rows however popular an e-mail is. Households are the connected components.
    """
    uses = (
        normalized.where(F.col("consumer_id").isNotNull() & F.col("email").isNotNull())
        .select("consumer_id", "email")
        .distinct()
    )
    first_user = uses.groupBy("email").agg(F.min("consumer_id").alias("first_user"))
    links = uses.join(first_user, "email").select("consumer_id", "first_user")
    labels = connected_components(links).toDF("consumer_id", "label")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("household_size"))
    grouped = labels.join(sizes, "label")
    return (
        consumers.select("consumer_id")
        .join(grouped, "consumer_id", "left")
        .select(
            "consumer_id",
            F.coalesce(F.col("label"), F.col("consumer_id")).alias("household_id"),
            F.coalesce(F.col("household_size"), F.lit(1)).cast("bigint").alias("household_size"),
        )
    )


def name_words(name: Column) -> Column:
    """The words of a cleaned name in lower case, of letters of any script, without accents."""
    letters = F.lower(F.regexp_replace(strip_accents(name), r"[^\p{L}\p{M} ]", ""))
    return F.filter(F.split(letters, " +"), lambda word: word != "")


def spelling_key(words: Column) -> Column:
    """A key that common misspellings share: no vowels after a word's first letter, no double letters, any word order."""

    def skeleton(word: Column) -> Column:
        rest = F.regexp_replace(word.substr(F.lit(2), F.length(word)), "[aeiouyhw]", "")
        return F.regexp_replace(F.concat(F.left(word, F.lit(1)), rest), r"(.)\1+", "$1")

    return F.array_join(F.array_sort(F.transform(words, skeleton)), " ")


def close_spelling(name: str, other: str) -> Column:
    """Whether two names differ in one letter at most, or one more for every ten letters."""
    return F.levenshtein(name, other) <= 1 + F.floor(F.length(name) / 10)


def links_of_names(people: DataFrame, names: DataFrame, shared: list[str]) -> DataFrame:
    """Consumers whose names are equal or spelled alike and who have the `shared` columns in common.

    `names` has each different name there with its smallest id. Every consumer is linked to
    that id, and only the different names are compared in pairs.

    These joins and those of `links_by_email` are told to shuffle: both sides grow with the
    consumers, but Spark takes them for small from the size of the compressed files, and would
    send them whole through its driver.
    """
    names = cut_lineage(names).hint("merge")
    same = people.join(names, [*shared, "name_key"]).select("consumer_id", "first_id")
    others = names.select(*shared, F.col("name_key").alias("other_key"), F.col("first_id").alias("consumer_id"))
    alike = names.join(others, shared).where(
        (F.col("name_key") < F.col("other_key")) & close_spelling("name_key", "other_key")
    )
    return same.unionByName(alike.select("consumer_id", "first_id")).where("consumer_id != first_id")


def links_by_email(people: DataFrame, most_names: int, max_chance: float) -> DataFrame:
    """Consumers with one e-mail whose names are equal or spelled alike, each linked to the name's smallest id.

    An e-mail that more than `most_names` different names use belongs to a company, or stands for
    having none, as tills enter it. There, different names are no evidence, however alike, and equal
    names are only if rare: among as many people picked from all the others, fewer than `max_chance`
    would be expected to have the name.
    """
    names = people.where(F.col("email").isNotNull()).groupBy("email", "name_key").agg(
        F.min("consumer_id").alias("first_id"), F.count_distinct("consumer_id").alias("n_here")
    )
    names = cut_lineage(names)
    users = names.groupBy("email").agg(F.count(F.lit(1)).alias("n_names"), F.sum("n_here").alias("n_users"))
    personal = users.where(F.col("n_names") <= most_names).select("email")
    close = links_of_names(people, names.join(personal.hint("merge"), "email").drop("n_here"), ["email"])

    n_people = people.select("consumer_id").distinct().count()
    bearers = people.groupBy("name_key").agg(F.count_distinct("consumer_id").alias("n_bearers"))
    # One more person than seen elsewhere, since a name that nobody else has isn't impossible.
    expected = F.col("n_users") * (F.col("n_bearers") - F.col("n_here") + 1) / (F.lit(n_people) - F.col("n_users") + 1)
    rare = (
        names.where(F.col("n_here") > 1)
        .join(users.where(F.col("n_names") > most_names).hint("merge"), "email")
        .join(bearers.hint("merge"), "name_key")
        .where(expected < max_chance)
        .select("email", "name_key", "first_id")
    )
    equal = people.join(rare.hint("merge"), ["email", "name_key"]).select("consumer_id", "first_id").where("consumer_id != first_id")
    return close.unionByName(equal)


def links_by_registration(people: DataFrame) -> DataFrame:
    """Consumers who share a spelling key and a registration date, each linked to the name's smallest id."""
    shared = ["spelling", "registered_on"]
    names = people.where(F.col("registered_on").isNotNull()).groupBy(*shared, "name_key").agg(
        F.min("consumer_id").alias("first_id")
    )
    return links_of_names(people, names, shared)


def duplicate_candidates(normalized: DataFrame, most_names: int = 20, max_chance: float = 0.05) -> DataFrame:
    """Registrations that are probably one person under several consumer ids.

    Names must be spelled alike, and an e-mail or a registration date must be the same; see
    `links_by_email` for e-mails that many people use. Groups are the connected components of
    such links, named by their smallest id.
    """
    people = normalized.where(F.col("consumer_id").isNotNull() & F.col("consumer_name").isNotNull()).select(
        "consumer_id", "consumer_name", "email", "registered_on"
    ).distinct().withColumn("words", name_words(F.col("consumer_name"))).where(F.size("words") > 0)
    people = cut_lineage(people.select(
        "consumer_id", "email", "registered_on",
        F.array_join(F.array_sort("words"), " ").alias("name_key"), spelling_key(F.col("words")).alias("spelling"),
    ))
    by_email = links_by_email(people, most_names, max_chance).withColumn("evidence", F.lit("email"))
    by_day = links_by_registration(people).withColumn("evidence", F.lit("registered_on"))
    links = cut_lineage(by_email.unionByName(by_day).distinct())
    groups = connected_components(links.select("consumer_id", "first_id")).toDF("consumer_id", "match_group")
    reasons = links.select(F.explode(F.array("consumer_id", "first_id")).alias("consumer_id"), "evidence").groupBy(
        "consumer_id"
    ).agg(F.array_sort(F.collect_set("evidence")).alias("evidence"))
    names = people.groupBy("consumer_id").agg(F.min("name_key").alias("name_key"))
    return groups.join(names.hint("merge"), "consumer_id").join(reasons.hint("merge"), "consumer_id").select(
        "consumer_id", "match_group", "name_key", "evidence"
    )
