"""City names that are probably misspelt: pairs of names within a state that differ by at most two characters.

No name is compared with all others.  Names that are two edits apart become equal when up to two characters are deleted
from each, so every name is filed under all its shortened forms and meets similar names there.  Forms grow with the square
of a name's length; long names are filed under their thirds instead, one of which two edits must leave intact.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.functions.stored import stored

T = Mapping[str, DataFrame]

MOST_EDITS = 2
# Two names that are both at most this long meet under shortened forms, all others under thirds.
SHORT = 30


def city_names(t: T) -> DataFrame:
    """Rows per state and lower-cased city name over geolocation, customers and sellers: (state, name, name_rows)."""
    sources = {"geolocation": "geolocation", "customers": "customer", "sellers": "seller"}
    rows = [t[table].select(F.col(f"{prefix}_state").alias("state"), F.lower(f"{prefix}_city").alias("name")) for table, prefix in sources.items()]
    named = rows[0].union(rows[1]).union(rows[2]).where("state is not null and name is not null")
    return named.groupBy("state", "name").agg(F.count("*").alias("name_rows"))


def _one_shorter(name: Column) -> Column:
    """All forms of a name with one character deleted."""
    places = F.when(F.length(name) > 0, F.sequence(F.lit(1), F.length(name))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))


def shortened(name: Column) -> Column:
    """A name and all its forms with one or two characters deleted."""
    once = _one_shorter(name)
    return F.array_distinct(F.concat(F.array(name), once, F.flatten(F.transform(once, _one_shorter))))


def _third(name: Column, length: Column, which: int, shift: int) -> Column:
    """A text for the third number ``which`` of a name of ``length`` characters, looked for ``shift`` characters away."""
    start = F.floor(length * which / 3).cast("int")
    end = F.floor(length * (which + 1) / 3).cast("int")
    return F.concat_ws("/", length, F.lit(which), F.substring(name, start + 1 + shift, end - start))


def _meetings(names: DataFrame) -> DataFrame:
    """Pairs of names of a state that share a form or a third; among them all that are at most two edits apart."""
    name, length = F.col("name"), F.length("name")
    forms = names.where(length <= SHORT).select("state", "name", F.explode(shortened(name)).alias("form"))
    pairs = forms.join(forms.withColumnRenamed("name", "other"), ["state", "form"]).where("name < other").select("state", "name", "other")

    # The longer name of a pair has the thirds of the shorter one, at most two characters away from where they are there.
    long = names.where(length >= SHORT - MOST_EDITS + 1)
    own = long.select("state", "name", F.explode(F.array(*[_third(name, length, i, 0) for i in range(3)])).alias("third"))
    shifts = range(-MOST_EDITS, MOST_EDITS + 1)
    sought = F.array(*[_third(name, length - less, i, shift) for less in range(MOST_EDITS + 1) for i in range(3) for shift in shifts if i or shift >= 0])
    sought = long.select("state", F.col("name").alias("other"), F.explode(F.array_distinct(sought)).alias("third"))
    met = own.join(sought, ["state", "third"]).where("name <> other")
    return pairs.union(met.select("state", F.least("name", "other").alias("name"), F.greatest("name", "other").alias("other"))).distinct()


def misspelled_cities(t: T) -> DataFrame:
    """Pairs of city names of one state with one or two edits between them, the rarer name first.

    An edit inserts, deletes or replaces one character.  Of equally frequent names, the smaller one comes second.
    """
    names = stored(city_names(t), "city-names")
    edits = F.levenshtein("name", "other", MOST_EDITS)
    pairs = _meetings(names).withColumn("edits", edits).where("edits > 0")
    pairs = pairs.join(names, ["state", "name"]).join(names.select("state", F.col("name").alias("other"), F.col("name_rows").alias("other_rows")), ["state", "other"])
    # The names of a pair are in order, so the first one is the smaller.
    rarer = F.col("name_rows") < F.col("other_rows")
    return pairs.select(
        "state",
        F.when(rarer, F.col("name")).otherwise(F.col("other")).alias("city"),
        F.when(rarer, F.col("other")).otherwise(F.col("name")).alias("similar_city"),
        "edits",
        F.least("name_rows", "other_rows").alias("city_rows"),
        F.greatest("name_rows", "other_rows").alias("similar_city_rows"),
    )
