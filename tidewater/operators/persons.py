"""Customer profiles that belong to one person, found despite typing errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import text
from tidewater.operators.components import components
from tidewater.sources.working import discard, saved

#: Names may differ by so many inserted, deleted or replaced characters.
MOST_EDITS = 2
#: Phone numbers agree by their last digits, whatever the prefix.
PHONE_DIGITS = 9


def _pieces(name: str, less: int, moved: int) -> Column:
    """Parts of ``name`` where pieces of names up to ``less`` characters shorter can stand, if moved up to ``moved`` places.

    A name is cut into one more near equal piece than it may have edits.
    """
    pieces, moves = MOST_EDITS + 1, 2 * moved + 1

    def part(n: Column) -> Column:
        i, length = F.floor(n / moves) % pieces, F.char_length(name) - F.floor(n / (moves * pieces))
        size, short = F.floor(length / pieces), pieces - length % pieces
        start = i * size + F.greatest(F.lit(0), i - short) + n % moves - moved
        size = size + (i >= short).cast("int")
        inside = (length >= 0) & (start >= 0) & (start + size <= F.char_length(name))
        return F.when(inside, F.xxhash64(length, i, F.substring(name, start.cast("int") + 1, size.cast("int"))))

    return F.array_distinct(F.array_compact(F.transform(F.sequence(F.lit(0), F.lit((less + 1) * pieces * moves - 1)), part)))


def similar_names(names: DataFrame) -> DataFrame:
    """``a`` and ``b``: the ids of names of one ``block`` that are at most ``MOST_EDITS`` apart.

    ``names``: block, name, id; no name twice in a block. Edits leave one of
    a name's pieces whole, moved by no more places than there are edits, so
    only names that share a piece there are compared. No such pair is missed,
    and a block with very many names never meets itself whole.
    """
    held = names.select("block", F.col("name").alias("a_name"), F.col("id").alias("a"), F.explode(_pieces("name", 0, 0)).alias("piece"))
    # The longer name of a pair looks for pieces of the shorter one.
    asking = names.select("block", F.col("name").alias("b_name"), F.col("id").alias("b"), F.explode(_pieces("name", MOST_EDITS, MOST_EDITS)).alias("piece"))
    near = F.levenshtein("a_name", "b_name", MOST_EDITS) >= 0
    return held.join(asking, ["block", "piece"]).where((F.col("a") != F.col("b")) & near).select("a", "b").distinct()


def same_persons(profiles: DataFrame) -> DataFrame:
    """``customer_id`` and ``person_id``, the smallest id among the profiles of the same person, for every profile.

    Two profiles are linked if their names are at most two edits apart and
    they share a phone number or an address; links chain. Case and outer
    white space don't matter. Missing names, phone numbers and addresses agree
    with nothing. Equal names at one number or address are compared once.
    """
    digits = F.regexp_replace("phone_number", "[^0-9]", "")
    phone = F.when(F.length(digits) >= PHONE_DIGITS, F.concat(F.lit("phone "), F.right(digits, F.lit(PHONE_DIGITS))))
    address = F.concat(F.lit("address "), text.normalize("address"))
    known = profiles.select("customer_id", text.normalize("name").alias("name"), F.explode(F.array(phone, address)).alias("block"))
    known = saved(known.where("name is not null and block is not null"), "profile-blocks")
    names = saved(known.groupBy("block", "name").agg(F.min("customer_id").alias("id")), "profile-names")
    shared = names.groupBy("block").count().where("count > 1").select("block")
    equal = known.join(names, ["block", "name"]).where("customer_id != id").select("customer_id", "id")
    persons = components(equal.union(similar_names(names.join(shared, "block", "left_semi"))))
    discard(known, names)
    found = profiles.join(persons, profiles["customer_id"] == persons["node"], "left")
    return found.select("customer_id", F.coalesce("component", "customer_id").alias("person_id"))
