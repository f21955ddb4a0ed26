"""Finding people who are registered more than once, despite typing errors.

Two registrations at one street and number belong to the same person if their
full names differ by at most two typing errors, and everything linked that way
is one person.  Names are compared within a house only:

- In an ordinary house every name meets every other.
- In a crowded one that would be quadratic.  Two names within two errors of
  each other share a string that both become by deleting at most two
  characters; only names with such a string in common meet.  A common surname
  is not enough for that, so its bearers stay apart and are spread over tasks.
  Long names, which have too many such strings, are cut in three: two errors
  leave one third intact, at most two places away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .components import connected_components

MAX_ERRORS = 2
CROWDED = 64
LONG_NAME = 40
HOUSE = ["street", "number"]

# All strings that a name becomes by deleting up to two of its characters.
DELETIONS = """if(length(name) = 0, array(''), concat(array(name), flatten(transform(
    sequence(1, length(name)), i -> concat(
        array(concat(left(name, i - 1), substr(name, i + 1))),
        if(i < length(name), transform(sequence(i + 1, length(name)), j ->
            concat(left(name, i - 1), substr(name, i + 1, j - i - 1), substr(name, j + 1))), array()))))))"""
# The thirds of a name, and where another name of at least its length would hold them.
THIRDS = """transform(sequence(0, 2), k -> concat_ws('|', length(name), k, substr(name,
    1 + k * length(name) div 3, (k + 1) * length(name) div 3 - k * length(name) div 3)))"""
HELD_THIRDS = """flatten(transform(sequence(length(name) - 2, length(name)), n ->
    flatten(transform(sequence(0, 2), k -> transform(sequence(-2, 2), s -> concat_ws('|', n, k, substr(name,
        greatest(1, 1 + k * n div 3 + s), (k + 1) * n div 3 - k * n div 3)))))))"""


def same_spelling(text: F.Column) -> F.Column:
    """Lower case, without white space at the ends and with single spaces inside."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def registrations(shoppers: DataFrame, addresses: DataFrame, counter_signups: DataFrame) -> DataFrame:
    """shopper_id, name, street, number: every place at which a person is registered."""
    people = shoppers.select("shopper_id", "first_name", "last_name")
    columns = ["shopper_id", "first_name", "last_name", "street_name", "street_number"]
    rows = addresses.join(people, "shopper_id").select(*columns).union(counter_signups.select(*columns))
    return rows.select("shopper_id", same_spelling(F.concat_ws(" ", "first_name", "last_name")).alias("name"),
                       same_spelling(F.col("street_name")).alias("street"), F.col("street_number").alias("number"))


def similar_names(residents: DataFrame, crowded: int = CROWDED, long_name: int = LONG_NAME) -> DataFrame:
    """first, second: the ids of two names of one house within two errors of each other.

    ``residents`` has ``name``, the columns of a house and ``id``, once per
    name and house.
    """
    sizes = residents.groupBy(HOUSE).agg(F.count(F.lit(1)).alias("names")).where("names > 1")
    sized = cut_lineage(residents.join(sizes, HOUSE))

    other = {"name": "other", "id": "second"}
    alike = (F.col("name") != F.col("other")) & (F.levenshtein("name", "other", MAX_ERRORS) >= 0)
    few, many = (sized.where(c).select(*HOUSE, "name", "id", F.xxhash64(*HOUSE, "name").alias("entry"))
                 for c in (f"names <= {crowded}", f"names > {crowded}"))
    neighbours = few.withColumnRenamed("id", "first").join(few.withColumnsRenamed(other).drop("entry"), HOUSE)

    # A name has a hundred such strings and more, so only two numbers stand for each.
    def keyed(rows: DataFrame, keys: str) -> DataFrame:
        return rows.select(*HOUSE, "entry", F.explode(F.array_distinct(F.expr(keys))).alias("text")).select(
            F.xxhash64(*HOUSE, "text").alias("key"), "entry")

    def meet(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(right.withColumnRenamed("entry", "other_entry"), "key").where("entry <> other_entry").select(
            F.least("entry", "other_entry").alias("entry"), F.greatest("entry", "other_entry").alias("other_entry"))

    # Lengths overlap by two, so names on both sides of the limit meet too.
    # Dealt out before it meets itself, so both sides share one shuffle.
    short = keyed(many.where(F.length("name") <= long_name + MAX_ERRORS), DELETIONS).repartition("key")
    long = many.where(F.length("name") > long_name)
    met = meet(short, short).union(meet(keyed(long, THIRDS), keyed(long, HELD_THIRDS))).distinct()
    # The names and houses themselves decide, so equal hashes link nobody.
    strangers = met.join(many.withColumnRenamed("id", "first"), "entry").join(
        many.withColumnsRenamed(other | {"entry": "other_entry"}), ["other_entry", *HOUSE])
    return neighbours.where(alike).select("first", "second").union(
        strangers.where(alike).select("first", "second")).distinct()


def duplicate_shoppers(shoppers: DataFrame, addresses: DataFrame, counter_signups: DataFrame,
                       crowded: int = CROWDED, long_name: int = LONG_NAME) -> DataFrame:
    """shopper_id, person_id, registrations: everyone who is registered under several ids.

    ``person_id`` is the smallest id of the person, ``registrations`` how many
    there are.  Entries without a street or a number prove nothing.
    """
    known = cut_lineage(registrations(shoppers, addresses, counter_signups)
                        .where("street <> '' AND number IS NOT NULL").distinct())
    named = cut_lineage(known.groupBy(*HOUSE, "name").agg(F.min("shopper_id").alias("id")))
    same = known.join(named, [*HOUSE, "name"]).where("shopper_id <> id").select("shopper_id", "id")
    links = same.union(similar_names(named, crowded, long_name)).toDF("a", "b").where("a <> b")
    people = cut_lineage(connected_components(links))
    sizes = people.groupBy("component").agg(F.count(F.lit(1)).alias("registrations"))
    return people.join(sizes, "component").select(
        F.col("node").alias("shopper_id"), F.col("component").alias("person_id"), "registrations")
