"""Which drug classes go together, and which members resemble each other by them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize, tasks_for
from .screening import NOT_AVAILABLE, claim_classes

#: Baskets of up to so many classes are compared by the classes they share;
#: larger ones have too many combinations and meet by MinHash signatures.
WIDE = 30
#: MinHash signatures have this many bands of this many values. Two baskets of
#: similarity s share a band with probability 1 - (1 - s^4)^59: 0.978 at 0.5.
BANDS, BAND_VALUES = 59, 4
#: One task counts about so many pairs of classes. They come in shares of one member-year,
#: of about so many pairs at most.
PAIRS_PER_TASK, PAIRS_PER_SHARE = 500_000, 50_000


def _different_classes(pharmacy: DataFrame, atc_dict: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """The different drug classes per key, with those that name none: (*keys, atc)."""
    return claim_classes(pharmacy, atc_dict).select(*keys, "atc").repartition(tasks, *keys, "atc").distinct()


def _named(atcs: Column) -> Column:
    """The usable classes of a list, in its order.

    They are picked from the grouped lists: a filter on the claims would let Spark
    send all claims, and not the dictionary, to every task of the lookup.
    """
    return F.array_except(atcs, F.array(*map(F.lit, (NOT_AVAILABLE, "-", ""))))


def codispensed_drug_classes(pharmacy: DataFrame, atc_dict: DataFrame) -> DataFrame:
    """Per year and pair of drug classes: the members who got both, those who
    got each, and how much more often than by chance they go together.

    Each member-year is reduced to its different classes, and these sets are
    written out. Pairs grow with the square of a set, so the number of pairs says
    how many tasks count them, and the pairs of a large set are dealt over several.
    """
    tasks = tasks_for(pharmacy)
    classes = _different_classes(pharmacy, atc_dict, tasks, "year", "lidano").repartition(tasks, "year", "lidano")
    sets = materialize(
        classes.groupBy("year", "lidano").agg(F.array_sort(_named(F.collect_list("atc"))).alias("atcs")).filter("size(atcs) > 0")
    )
    n = F.size("atcs").cast("bigint")
    ordered_pairs = sets.agg(F.sum(n * (n - 1)).alias("n")).first()["n"] or 0
    # Each share of a large set pairs some of its classes, evenly picked, with the later ones.
    shares = F.ceil(n * (n - 1) / 2 / PAIRS_PER_SHARE)
    left = (
        sets.filter(n > 1)
        .select("year", "lidano", "atcs", shares.alias("shares"), F.explode(F.sequence(F.lit(1), shares)).alias("share"))
        .repartition(1 + ordered_pairs // 2 // PAIRS_PER_TASK, "year", "lidano", "share")
        .select("year", "atcs", "shares", "share", F.posexplode("atcs").alias("at", "atc_1"))
        .filter("at % shares + 1 = share")
    )
    later = F.slice("atcs", F.col("at") + 2, F.size("atcs"))
    members = F.count(F.lit(1)).alias("members")
    pairs = left.select("year", "atc_1", F.explode(later).alias("atc_2")).groupBy("year", "atc_1", "atc_2").agg(members)
    alone = sets.select("year", F.explode("atcs").alias("atc")).groupBy("year", "atc").agg(members)
    each = lambda c: alone.select("year", F.col("atc").alias(f"atc_{c}"), F.col("members").alias(f"members_{c}"))
    everyone = sets.groupBy("year").agg(F.count(F.lit(1)).alias("n"))
    real = lambda c: F.col(c).cast("double")
    return pairs.join(each(1), ["year", "atc_1"]).join(each(2), ["year", "atc_2"]).join(everyone, "year").select(
        "year", "atc_1", "atc_2", "members", "members_1", "members_2",
        (real("members") * real("n") / (real("members_1") * real("members_2"))).alias("lift"),
    )


def _band_keys(atcs: str) -> Column:
    """One hash per band of the MinHash signature of a set of classes."""
    least = lambda seed: F.array_min(F.transform(atcs, lambda c: F.xxhash64(c, F.lit(seed))))
    return F.array(*(F.xxhash64(*(least(BAND_VALUES * b + v) for v in range(BAND_VALUES))) for b in range(BANDS)))


def _least_shared(classes: Column, similarity: float) -> Column:
    """The classes that two baskets of that similarity share at least, given how
    many classes they have together."""
    return F.ceil(classes * (similarity / (1 + similarity)) - 1e-9)


def _combinations(atcs: str, of: int) -> Column:
    """All combinations of so many elements of an array, in its order."""
    after = lambda at: F.slice(atcs, at + 2, F.size(atcs))
    if of == 1:
        return F.transform(atcs, lambda a: F.array(a))
    if of == 2:
        return F.flatten(F.transform(atcs, lambda a, at: F.transform(after(at), lambda b: F.array(a, b))))
    third = lambda at, to: F.slice(atcs, at + to + 3, F.size(atcs))
    return F.flatten(F.flatten(F.transform(atcs, lambda a, at: F.transform(after(at), lambda b, to: F.transform(third(at, to), lambda c: F.array(a, b, c))))))


def _similar_by_classes(baskets: DataFrame, similarity: float, least_classes: int) -> DataFrame:
    """All pairs of similar baskets, found by up to three classes that they share.

    The classes of a basket are in order from rare to common. Two baskets that
    must share m classes have the first three of these (all, if m is less) among
    all but the last m - 3 classes of either. They meet by those three only, so
    each pair comes up once.
    """
    n = F.size("atcs")
    partner = F.greatest(F.lit(least_classes), F.ceil(n * similarity - 1e-9))
    least, most = _least_shared(n + partner, similarity), _least_shared(n + F.floor(n / similarity + 1e-9), similarity)
    keyed = []
    for of in (1, 2, 3):
        used = (F.least(least, F.lit(3)) <= of) & (F.least(most, F.lit(3)) >= of)
        first = baskets.filter(used).withColumn("first", F.slice("atcs", 1, (n - F.greatest(least, F.lit(of)) + of).cast("int")))
        keyed.append(first.select("id", "atcs", F.explode(_combinations("first", of)).alias("key")))
    left = reduce(DataFrame.union, keyed).withColumn("hash", F.xxhash64("key"))
    right = left.select(F.col("id").alias("id_2"), F.col("atcs").alias("atcs_2"), "hash")
    common, together = F.array_intersect("atcs", "atcs_2"), F.size("atcs") + F.size("atcs_2")
    least = _least_shared(together, similarity)
    met = (F.col("id") < F.col("id_2")) & (F.size("key") == F.least(least, F.lit(3)))
    return (
        left.join(right, "hash")
        .filter(met & (F.size(common) >= least) & (F.slice(common, 1, F.size("key")) == F.col("key")))
        .select("id", "id_2", F.size(common).alias("shared"), together.alias("together"))
        .select("id", "id_2", "shared", (F.col("shared") / (F.col("together") - F.col("shared"))).alias("similarity"))
    )


def _similar_by_signature(baskets: DataFrame, similarity: float) -> DataFrame:
    """Pairs of similar baskets of which one has more than `WIDE` classes, found
    where a band of their MinHash signatures agrees."""
    least = lambda seed: F.array_min(F.transform("atcs", lambda c: F.xxhash64(c, F.lit(seed))))
    bands = F.array(*(F.xxhash64(*(least(BAND_VALUES * b + v) for v in range(BAND_VALUES))) for b in range(BANDS)))
    keyed = baskets.filter(F.size("atcs") > WIDE * similarity).select("id", "atcs", F.posexplode(bands).alias("band", "key"))
    other = keyed.select(F.col("id").alias("id_2"), F.col("atcs").alias("atcs_2"), "band", "key")
    most, shared = F.greatest(F.size("atcs"), F.size("atcs_2")), F.size(F.array_intersect("atcs", "atcs_2"))
    return (
        keyed.join(other, ["band", "key"])
        .filter((F.col("id") < F.col("id_2")) & (most > WIDE) & (F.least(F.size("atcs"), F.size("atcs_2")) >= most * similarity))
        .select("id", "id_2", shared.alias("shared"), (shared / (F.size("atcs") + F.size("atcs_2") - shared)).alias("similarity"))
        .filter(F.col("similarity") >= similarity)
        .distinct()
    )


def members_with_similar_baskets(
    pharmacy: DataFrame, atc_dict: DataFrame, similarity: float = 0.5, least_classes: int = 3
) -> DataFrame:
    """Pairs of members who got much the same drug classes over the whole
    history: (lidano_1, lidano_2, shared, similarity).

    Members with equal baskets are joined into one basket first, so only
    different baskets are compared. Baskets of up to `WIDE` classes meet where
    they share their rarest common classes, which misses none. Pairs with a larger
    basket meet by MinHash signatures: at a similarity of 0.5 some 2% of these are
    missed, fewer above it. The exact Jaccard similarity decides. Members with
    fewer than `least_classes` classes are left out.
    """
    tasks = tasks_for(pharmacy)
    classes = materialize(_different_classes(pharmacy, atc_dict, tasks, "lidano"))
    usual = classes.groupBy("atc").agg(F.count(F.lit(1)).alias("n"))
    members = materialize(
        classes.join(usual, "atc")
        .repartition(tasks, "lidano")
        .groupBy("lidano")
        .agg(_named(F.array_sort(F.collect_list(F.struct("n", "atc")))["atc"]).alias("atcs"))
        .filter(F.size("atcs") >= least_classes)
    )
    baskets = materialize(members.select("atcs").distinct().withColumn("id", F.monotonically_increasing_id()))
    small = baskets.filter(F.size("atcs") <= WIDE).repartition(tasks)
    alike = _similar_by_classes(small, similarity, least_classes).union(_similar_by_signature(baskets, similarity))
    same = baskets.select("id", F.col("id").alias("id_2"), F.size("atcs").alias("shared"), F.lit(1.0).alias("similarity"))
    of_basket = materialize(members.join(baskets, "atcs").select("id", "lidano"))
    first, second = of_basket.withColumnRenamed("lidano", "a"), of_basket.select(F.col("id").alias("id_2"), F.col("lidano").alias("b"))
    return (
        alike.union(same)
        .join(first, "id")
        # Few rows come in and many go out, so the number of tasks is set.
        .repartition(tasks, "id_2")
        .join(second, "id_2")
        .filter((F.col("id") != F.col("id_2")) | (F.col("a") < F.col("b")))
        .select(
            F.least("a", "b").alias("lidano_1"),
            F.greatest("a", "b").alias("lidano_2"),
            F.col("shared").cast("bigint").alias("shared"),
            "similarity",
        )
    )
