"""Matching names that were typed by hand to the names they were meant to be."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Letters in a group, and the edits up to which names match.
GROUP, EDITS = 2, 2
#: An edit changes at most GROUP of a name's letter groups, so two close names share one of this
#: many of their rarest groups, if both have as many.
RAREST = GROUP * EDITS + 1
#: Letters of a name with as many groups.
LONG_ENOUGH = RAREST + GROUP - 1


def _listed(names: DataFrame, within: str, name: str) -> DataFrame:
    """(within, name, compared): distinct names, and how they compare: without case and trailing spaces."""
    known = names.select(F.col(within).alias("within"), F.col(name).alias("name")).distinct().where("within is not null and name is not null")
    return known.withColumn("compared", F.lower(F.rtrim("name")))


def _remains(name: Column) -> Column:
    """All texts that are left of a name without up to EDITS of its letters."""

    def shorter(text: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
        return F.transform(places, lambda i: F.concat(F.left(text, i - 1), F.substr(text, i + 1)))

    texts = F.array(name)
    for _ in range(EDITS):
        texts = F.array_distinct(F.flatten(F.transform(texts, lambda text: F.concat(F.array(text), shorter(text)))))
    return texts


def _with_groups(names: DataFrame) -> DataFrame:
    """Names of at least LONG_ENOUGH letters with their letter groups as ``key``.

    Each group says how often it stood in the name before, so that repeats count.
    """
    starts = F.sequence(F.lit(1), F.length("compared") - GROUP + 1)
    # A column of its own, so that it isn't made anew for every group.
    own = names.where(F.length("compared") >= LONG_ENOUGH).withColumn("every", F.transform(starts, lambda i: F.substr(F.col("compared"), i, F.lit(GROUP))))
    before = F.transform("every", lambda group, i: F.concat(group, F.size(F.filter(F.slice("every", 1, i), lambda other: other == group)).cast("string")))
    return own.withColumn("key", F.explode(before)).drop("every")


def similar_names(typed: DataFrame, names: DataFrame, within: str, name: str) -> DataFrame:
    """Every name at most two edits away from a typed one, in the same ``within``.

    An edit inserts, deletes or replaces one letter; case and trailing spaces don't count.
    Both tables have the columns ``within`` and ``name``; null values match nothing. Returns
    (within, typed_name, name, edits), one row for each distinct pair, spelled as in the tables.

    Names meet only if they share a key. Long names are keyed by their rarest letter groups, so
    a common ending such as "school" brings no names together; short ones, which a few edits
    can change throughout, by what is left of them without two letters.
    """
    sides = {"typed": _listed(typed, within, name), "name": _listed(names, within, name)}
    long = {side: _with_groups(own) for side, own in sides.items()}
    counts = long["typed"].select("key").union(long["name"].select("key")).groupBy("key").count()

    def keyed(side: str) -> DataFrame:
        short = sides[side].where(F.length("compared") < LONG_ENOUGH + EDITS)
        columns = ["within", "name", "compared"]
        groups = F.slice(F.array_sort(F.collect_list(F.struct("count", "key"))), 1, RAREST)
        rare = long[side].join(counts, "key").groupBy(*columns).agg(groups.alias("rarest")).select(*columns, F.explode("rarest.key").alias("key"))
        both = short.select(*columns, F.explode(_remains(F.col("compared"))).alias("key")).union(rare)
        return both.select("within", "key", F.col("name").alias(side), F.col("compared").alias(f"{side}_compared"))

    edits = F.levenshtein("typed_compared", "name_compared", EDITS)
    near = F.abs(F.length("typed_compared") - F.length("name_compared")) <= EDITS
    return (
        keyed("typed")
        .join(keyed("name"), ["within", "key"])
        .where(near)
        .select("within", "typed", "name", edits.alias("edits"))
        .where("edits >= 0")
        .distinct()
        .select(F.col("within").alias(within), F.col("typed").alias("typed_name"), F.col("name").alias(name), "edits")
    )
