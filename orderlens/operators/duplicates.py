"""Customer accounts that probably belong to one person.

Two accounts are compared by name, city and signup day. Each agreement counts
for more the rarer the shared value is: many people share a common name, hardly
any a rare one. How common duplicates are at all is not given but learned: they
are what exceeds the coincidences that the frequencies explain.

Accounts are paired only where the values that they share are rare enough to
make them probable duplicates. By chance alone, at most half as many such pairs
exist as there are accounts, so the work stays linear however common a name is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import checkpoint_root
from orderlens.sources.spellings import composed
from orderlens.sources.tables import ShopTables

# How often two accounts of one person agree.
SAME_NAME, NAME_ONE_EDIT_APART = 0.9, 0.05
SAME_CITY, SAME_DAY = 0.7, 0.2


def comparable_accounts(customers: DataFrame) -> DataFrame:
    """``customer_id, name, city, day`` without differences in case, spaces or Unicode form; empty values are null."""
    def plain(column: str):
        text = F.btrim(F.regexp_replace(F.lower(composed(F.col(column))), r"\s+", " "))
        return F.when(text != "", text).alias(column)

    return (customers.select("customer_id", plain("customer_name"), plain("city"), "signup_date")
            .toDF("customer_id", "name", "city", "day").where("name is not null"))


def name_rarity(accounts: DataFrame, total: int) -> DataFrame:
    """Each distinct ``name`` with its ``accounts`` and ``by_chance``, how many others may hold it without being a duplicate.

    That is the number of holders beyond two or, if larger, what the frequencies of
    its words suggest. So a long name that occurs twice is no coincidence.
    """
    names = accounts.groupBy("name").agg(F.count("*").alias("accounts"))
    words = names.select("name", "accounts", F.explode(F.split("name", " ")).alias("word"))
    shares = words.groupBy("word").agg((F.sum("accounts") / F.lit(total)).alias("share"))
    expected = words.join(shares, "word").groupBy("name", "accounts").agg(
        (F.exp(F.sum(F.ln("share"))) * total).alias("expected"))
    return expected.select("name", "accounts", F.greatest(F.col("accounts") - 2.0, "expected", F.lit(1e-9)).alias("by_chance"))


def names_one_edit_apart(names: DataFrame) -> DataFrame:
    """Pairs of distinct names that one inserted, missing or other letter tells apart: the rarer as ``written``, the other as ``name``.

    Such names have a form in common once at most one letter is left out of each.
    """
    shorter = F.transform(F.sequence(F.lit(1), F.char_length("name")), lambda i: F.xxhash64(
        F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.char_length("name")))))
    forms = names.where(F.char_length("name") > 3).select(
        "name", "accounts", F.explode(F.array_distinct(F.concat(F.array(F.xxhash64("name")), shorter))).alias("form"))
    rarer = forms.toDF("written", "written_by", "form")
    return (rarer.join(forms, "form")
            .where((F.struct("written_by", "written") < F.struct("accounts", "name")) & (F.levenshtein("written", "name", 1) == 1))
            .select("written", "written_by", "name").distinct())


def with_rare_keys(rows: DataFrame, least: float, fewest: bool = False) -> DataFrame:
    """``rows`` once for each ``key``: values that they share with few enough accounts for the odds to reach ``least``.

    Takes ``name_odds``, ``city_odds`` and ``day_odds``. With ``fewest``, a key is left out if a part
    of its values is rare enough already: accounts that share all of them also share that part.
    """
    # What two accounts share beside the name, and the highest odds that follow if they share no more.
    shared = {(): F.lit(1.0), ("city",): F.col("city_odds"), ("day",): F.col("day_odds"),
              ("city", "day"): F.col("city_odds") * F.col("day_odds")}
    rare = {values: F.coalesce(F.col("name_odds") * odds >= least, F.lit(False)) for values, odds in shared.items()}

    def key(values: tuple[str, ...]):
        found = rare[values]
        for part in rare:
            if fewest and set(part) < set(values):
                found = found & ~rare[part]
        return F.when(found, F.xxhash64(F.lit("+".join(values)), "name", *values))

    return rows.withColumn("key", F.explode(F.array_compact(F.array(*[key(values) for values in rare]))))


def probable_pairs(accounts: DataFrame, total: int, least: float) -> DataFrame:
    """Pairs of accounts whose ``odds`` of being one person reach ``least`` if every account had a duplicate."""
    names = name_rarity(accounts, total).checkpoint()
    alike = names.select("name", F.col("name").alias("written"), (SAME_NAME / F.col("by_chance")).alias("name_odds")).union(
        names_one_edit_apart(names).select("name", "written", NAME_ONE_EDIT_APART / (F.col("written_by") - 0.5))).checkpoint()
    cities = accounts.where("city is not null").groupBy("city").agg((SAME_CITY * total / F.count("*")).alias("city_odds"))
    days = accounts.where("day is not null").groupBy("day").agg((SAME_DAY * total / F.count("*")).alias("day_odds"))

    def with_odds(rows: DataFrame) -> DataFrame:
        return rows.join(cities, "city", "left").join(days, "day", "left")

    one = with_rare_keys(with_odds(accounts.withColumnRenamed("name", "written").join(alike, "written")), least, fewest=True)
    # The other account needs only keys that some account with such a name can have.
    highest = alike.groupBy("name").agg(F.max("name_odds").alias("name_odds"))
    other = with_rare_keys(with_odds(accounts.join(highest, "name")), least).select(
        "key", *[F.col(column).alias(f"other_{column.removeprefix('customer_')}") for column in ("customer_id", "name", "city", "day")])
    ordered = (F.col("written") != F.col("name")) | (F.col("customer_id") < F.col("other_id"))

    def odds(value: str, agree: float):
        same = F.col(value) == F.col(f"other_{value}")
        return F.when(same, F.col(f"{value}_odds")).when(~same, 1 - agree).otherwise(1.0)

    return (one.join(other, "key").where((F.col("name") == F.col("other_name")) & ordered)
            .select(F.least("customer_id", "other_id").alias("customer_id_a"), F.greatest("customer_id", "other_id").alias("customer_id_b"),
                    (F.col("written") == F.col("name")).alias("same_name"),
                    F.coalesce(F.col("city") == F.col("other_city"), F.lit(False)).alias("same_city"),
                    F.abs(F.date_diff("day", "other_day")).alias("days_apart"),
                    (F.col("name_odds") * odds("city", SAME_CITY) * odds("day", SAME_DAY)).alias("odds"))
            .where(F.col("odds") >= least).dropDuplicates(["customer_id_a", "customer_id_b"]))


def duplicate_share(pairs: DataFrame, total: int, steps: int = 500) -> float:
    """The share of accounts with a duplicate that makes the found ``odds`` most likely, by expectation maximization.

    Only counts per rounded logarithm of the odds leave the tasks.
    """
    level = F.round(F.log2("odds") * 4)
    counts = [(2 ** (row.level / 4), row.pairs) for row in pairs.groupBy(level.alias("level")).agg(F.count("*").alias("pairs")).collect()]
    share = 1.0
    for _ in range(steps):
        share = min(1.0, 2 / max(total, 1) * sum(pairs * share * odds / (share * odds + 1) for odds, pairs in counts))
    return share


def possible_duplicate_customers(t: ShopTables, probability: float = 0.5) -> DataFrame:
    """Pairs of accounts that belong to one person with at least the given ``probability``.

    Returns ``customer_id_a, customer_id_b`` (the smaller id first), ``same_name``
    (false if one letter differs), ``same_city``, ``days_apart`` (between the
    signups, null if one is unknown) and ``probability``. A missing city or day
    speaks neither for nor against; accounts without a name are left out.
    """
    checkpoint_root(t.customers.sparkSession)
    accounts = comparable_accounts(t.customers).checkpoint()
    total = accounts.count()
    pairs = probable_pairs(accounts, total, probability / (1 - probability)).checkpoint()
    odds = F.col("odds") * duplicate_share(pairs, total)
    return (pairs.withColumn("probability", odds / (odds + 1)).where(F.col("probability") >= probability)
            .select("customer_id_a", "customer_id_b", "same_name", "same_city", "days_apart", "probability"))
