"""Athletes who were registered under several IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.components import connected_components
from starforge.session import checkpoint_root


def merge_duplicate_ids(entries: DataFrame) -> DataFrame:
    """One row per ID of each person who has more than one: the person's smallest ID, how many
    IDs there are, and the entries of this one.

    Two IDs belong together if entries of them agree in name (outer spaces and case ignored) and
    sex (case ignored) and their birth years, Year less Age, are at most one apart; also through
    further IDs.  Entries that lack one of these link nothing.  ``entries`` holds distinct entries
    with an ID and Age as a number.

    No pairs are listed: the IDs of one name, sex and birth year are linked to the smallest of
    them, and that one to the smallest of the year before.
    """
    checkpoint_root(entries.sparkSession)
    name = F.lower(F.trim("Name"))
    person = ["name", "sex", "born"]
    counted = entries.select(
        "ID", F.when(name != "", name).alias("name"), F.lower("Sex").alias("sex"),
        (F.col("Year").cast("long") - F.col("Age")).alias("born"),
    ).groupBy("ID", *person).agg(F.count(F.lit(1)).alias("entries")).checkpoint()

    known = counted.dropna(subset=person)
    smallest = known.groupBy(*person).agg(F.min("ID").alias("a"))
    by_year = Window.partitionBy("name", "sex").orderBy("born")
    year_before = F.when(F.col("born") - F.lag("born").over(by_year) == 1, F.lag("a").over(by_year))
    links = known.join(smallest, person).select("a", F.col("ID").alias("b")).union(
        smallest.select("a", year_before.alias("b")).dropna()
    )
    persons = connected_components(links).withColumnsRenamed({"node": "ID", "component": "person_id"})
    sizes = persons.groupBy("person_id").agg(F.count(F.lit(1)).alias("ids"))
    totals = counted.groupBy("ID").agg(F.sum("entries").alias("entries"))
    return persons.join(sizes, "person_id").join(totals, "ID").select("ID", "person_id", "ids", "entries")
