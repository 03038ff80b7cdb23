"""Pairwise analyses of owners and agencies: co-investment and set similarity joins.

Both similarity joins are exact. They use prefix filtering (Bayardo et al., 2007; Xiao et al.,
2008): with elements sorted by ascending frequency, two sufficiently similar sets must share an
element in their prefixes. High-frequency elements, such as a national owner or a boilerplate
phrase, sort last and generate no candidates on their own. Most false positives are pruned in the
join by a bitmap filter on 64-bit digests (Sandes et al., 2020).

Trigrams have low cardinality, so false-positive name pairs grow quadratically with the number of
names. They are all filtered out within the join task, and only qualifying pairs are shuffled.
"""

from bisect import bisect
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_repeat,
    arrays_overlap,
    bit_count,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    first,
    get,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    md5,
    pmod,
    regexp_extract_all,
    sequence,
    shiftright,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from stakeline.functions.evaluation import evaluate_once
from stakeline.functions.text import name_key
from stakeline.operators.calendars import AGENCY_DATE, date_set
from stakeline.operators.pools import POOL, PooledRosters
from stakeline.runtime.scratch import materialize
from stakeline.runtime.skew import (
    ROWS_PER_SALT,
    join_lookup,
    rank_within_key,
    salted_join,
)

NAME_SIMILARITY = Fraction(7, 10)
ROSTER_SIMILARITY = Fraction(1, 2)
MIN_ROSTER_SIZE = 3

# Above each of these name counts, signatures use one more trigram to stay selective.
NAMES_PER_SIGNATURE_WIDTH = (30_000, 10_000_000)
MAX_TRIGRAMS_COMBINED = 48
# Longer names would saturate a single 64-bit digest, so they also get one with this many words.
LONG_DIGEST_WORDS = 16
# Names that share a word often pass one digest filter by chance, but rarely three independent ones.
NAME_DIGESTS = ("digest", "second_digest", "third_digest")
# Salt buckets for a join key present in every set. Less frequent keys get proportionally fewer.
MAX_SALTS = 1024


def co_investor_pairs(pooled: PooledRosters) -> DataFrame:
    """Return pairs of financial owners in the same agency on the same date, with agency counts.

    Each investment is aggregated to one row with an array of dates before the join, so two owners
    are compared once per agency rather than once per roster. Two pooled owners are compared only
    once for all agencies with the same pool history.
    """
    own, shared = _investments(pooled)
    portfolios = own.unionByName(shared, allowMissingColumns=True).groupBy("owner")
    portfolios = portfolios.agg(F.sum("weight").alias("agencies"))
    own, shared = (
        join_lookup(investments, portfolios, ["owner"]) for investments in (own, shared)
    )

    def join_overlapping(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
        sides = _suffix_columns(left, "a", [key]), _suffix_columns(right, "b", [key])
        return salted_join(*sides, [key], "owner_a").where(
            arrays_overlap("dates_a", "dates_b")
        )

    is_ordered = col("owner_a") < col("owner_b")
    own_weight = (~arrays_overlap("shared_dates_a", "shared_dates_b")).cast("bigint")
    own_keys = own.select("ccn", "owner").toDF("ccn_a", "owner_b")
    mixed_pairs = join_overlapping(own.dropna(subset="course"), shared, "course")
    cols = [
        least("owner_a", "owner_b").alias("owner_a"),
        greatest("owner_a", "owner_b").alias("owner_b"),
        array_intersect("dates_a", "dates_b").alias("met_on"),
        least("agencies_a", "agencies_b").alias("agencies"),
    ]
    return (
        join_overlapping(own, own, "ccn")
        .where(is_ordered)
        .select(*cols, own_weight.alias("weight"))
        .union(
            mixed_pairs.join(own_keys, own_keys.columns, "left_anti").select(
                *cols, own_weight
            )
        )
        .union(
            join_overlapping(shared, shared, "course")
            .where(is_ordered)
            .select(*cols, "weight_a")
        )
        .groupBy("owner_a", "owner_b")
        .agg(
            F.sum("weight").alias("shared_agencies"),
            F.min(array_min("met_on")).alias("first_date"),
            F.max(array_max("met_on")).alias("last_date"),
            (F.sum("weight") / F.min("agencies")).alias("overlap"),
        )
    )


def similar_rosters(
    pooled: PooledRosters, threshold: Fraction = ROSTER_SIMILARITY
) -> DataFrame:
    """Return agency pairs whose owner sets on a date have Jaccard similarity >= ``threshold``.

    Roster size is unbounded, so a roster is never collected into an array: owners are ranked with
    a range sort, and candidate pairs are verified by joining their rows.
    """
    owner_key = ["snapshot_date", "owner_id"]
    members = materialize(_weighted_owners(pooled), "roster-members")
    sizes = members.groupBy(*AGENCY_DATE).agg(
        F.sum("weight").alias("size"),
        (F.max("weight") - 1).alias("merged"),
        _digest("owner_id"),
    )
    agency_counts = members.groupBy(*owner_key).agg(count("*").alias("agencies"))
    multi_agency_owners = join_lookup(
        join_lookup(members, agency_counts.where(col("agencies") > 1), owner_key),
        sizes.where(col("size") >= MIN_ROSTER_SIZE),
        AGENCY_DATE,
    )
    order_by = [desc("weight"), desc("agencies"), "owner_id"]
    bound, max_overlap = (
        col(column) + col("merged") for column in ("rank", "shareable")
    )
    ranked = materialize(
        rank_within_key(multi_agency_owners, AGENCY_DATE, order_by, "rank", "shareable")
        .where(_is_similar(max_overlap, max_overlap, col("size"), threshold))
        .select(
            *owner_key,
            col("ccn").alias("id"),
            "weight",
            "size",
            "digest",
            bound.alias("reach"),
        ),
        "ranked-owners",
    )
    num_agencies = ranked.select("id").distinct().count()
    candidates = _candidate_pairs(
        ranked, owner_key, ["digest"], num_agencies, threshold
    )
    candidates = candidates.select("snapshot_date", "id_a", "id_b", "size_a", "size_b")
    candidates = materialize(candidates.distinct(), "candidates")
    left, right = (
        _suffix_columns(ranked.select(*owner_key, "id", "weight"), side, owner_key)
        for side in "ab"
    )
    shared_count = col("shared_owners")
    return (
        salted_join(candidates, left, ["snapshot_date", "id_a"], "id_b")
        .join(right, [*owner_key, "id_b"], "left_semi")
        .groupBy(*candidates.columns)
        .agg(F.sum("weight_a").alias("shared_owners"))
        .where(_is_similar(shared_count, col("size_a"), col("size_b"), threshold))
        .select(
            "snapshot_date",
            least("id_a", "id_b").alias("ccn_a"),
            greatest("id_a", "id_b").alias("ccn_b"),
            shared_count,
            _jaccard(shared_count).alias("similarity"),
        )
    )


def similar_owner_names(
    rosters: DataFrame, threshold: Fraction = NAME_SIMILARITY
) -> DataFrame:
    """Return normalized name pairs whose trigram sets have Jaccard similarity >= ``threshold``."""
    names = materialize(
        rosters.select("owner_name")
        .distinct()
        .select(evaluate_once(name_key("owner_name")).alias("id"))
        .where(length("id") >= 3)
        .distinct(),
        "owner-names",
    )
    occurrences = names.withColumn("trigram", explode(_trigrams("id")))
    sorted_trigrams = sort_array(collect_list(struct("count", "trigram")))["trigram"]
    is_long = col("size") > MAX_TRIGRAMS_COMBINED
    digests = [
        _digest("trigram", seed).alias(name) for seed, name in enumerate(NAME_DIGESTS)
    ]
    # Spark underestimates the size of exploded rows. The outer join stops it broadcasting them.
    trigram_sets = materialize(
        join_lookup(
            occurrences, occurrences.groupBy("trigram").count(), ["trigram"], "left"
        )
        .groupBy("id")
        .agg(sorted_trigrams.alias("trigrams"), count("*").alias("size"), *digests)
        .withColumn("long_digest", when(is_long, _long_digest("trigrams"))),
        "ordered-trigrams",
    )
    num_names = names.count()
    signatures = _signatures(
        trigram_sets, 1 + bisect(NAMES_PER_SIGNATURE_WIDTH, num_names), threshold
    )
    shared_count = col("shared")
    overlap = F.size(array_intersect(_trigrams("id_a"), _trigrams("id_b")))
    return (
        _candidate_pairs(signatures, ["signature"], NAME_DIGESTS, num_names, threshold)
        .withColumn(
            "shared",
            evaluate_once(when(_passes_long_digest_filter(threshold), overlap)),
        )
        .where(_is_similar(shared_count, col("size_a"), col("size_b"), threshold))
        .select(
            least("id_a", "id_b").alias("name_a"),
            greatest("id_a", "id_b").alias("name_b"),
            _jaccard(shared_count).alias("similarity"),
        )
        .distinct()
    )


def _investments(pooled: PooledRosters) -> tuple[DataFrame, DataFrame]:
    """Aggregate each financial owner's ``dates`` by agency and by pool history (``course``).

    ``shared_dates`` is the subset of dates that come from a pool. ``weight`` is the number of
    agencies that a row adds to the owner's portfolio.
    """
    owners = pooled.identified().transform(lambda df: df.where("is_financial"))
    owners = owners.per_owner(lit(False).alias("is_shared"))
    histories = owners.members.groupBy("ccn").agg(
        collect_list(struct(*POOL)).alias("pools")
    )
    histories = histories.withColumn("course", md5(to_json(sort_array("pools"))))
    shared_date = when(col("is_shared"), col("snapshot_date"))
    own = (
        owners.own.unionByName(owners.echoes().withColumn("is_shared", lit(True)))
        .groupBy("ccn", col("owner_id").alias("owner"))
        .agg(date_set().alias("dates"), date_set(shared_date).alias("shared_dates"))
        .withColumn("weight", (F.size("shared_dates") == 0).cast("bigint"))
    )
    pools = histories.groupBy("course").agg(count("*"), first("pools"))
    pools = pools.toDF("course", "weight", "pools").select(
        "course", "weight", inline("pools")
    )
    shared = (
        join_lookup(owners.shared, pools, POOL)
        .groupBy("course", "weight", col("owner_id").alias("owner"))
        .agg(date_set().alias("dates"), date_set().alias("shared_dates"))
    )
    own = join_lookup(own, histories.drop("pools"), ["ccn"], "left")
    return materialize(own, "investments"), materialize(shared, "shared-investments")


def _weighted_owners(pooled: PooledRosters) -> DataFrame:
    """Return each agency's owners, merging those unique to its pool into one weighted row."""
    owner_key = ["snapshot_date", "owner_id"]
    owners = pooled.identified().per_owner(lit(1).cast("bigint").alias("weight"))
    unpooled = owners.own_beside_shared().where(isnull("shared")).drop("pool", "shared")
    counts = (
        owners.shared.select(*owner_key)
        .union(unpooled.select(*owner_key))
        .groupBy(*owner_key)
        .count()
    )
    merged = (
        join_lookup(owners.shared, counts, owner_key)
        .groupBy(*POOL, when(col("count") > 1, col("owner_id")).alias("apart"))
        .agg(F.min("owner_id").alias("owner_id"), count("*").alias("weight"))
    )
    return unpooled.union(
        salted_join(owners.members, merged, POOL, "ccn").select(*unpooled.columns)
    )


def _signatures(names: DataFrame, max_width: int, threshold: Fraction) -> DataFrame:
    """Generate prefix signatures: hashed trigram combinations that could be a pair's rarest match.

    Trigrams have low cardinality, so at scale even a rare one matches many names; combinations are
    more selective. Very short and very long names use single trigrams, as they have too few or too
    many combinations. The smaller name in a pair determines the width, so each name emits
    signatures for every width that a matching name could use.
    """
    size, width = col("size"), col("width")
    min_overlap = ceil(size * threshold.numerator / threshold.denominator)

    def get_width(other_size: Column) -> Column:
        is_short = _is_similar(lit(max_width - 1), other_size, other_size, threshold)
        is_long = other_size > MAX_TRIGRAMS_COMBINED
        return when(is_short | is_long, 1).otherwise(max_width)

    widths = array_distinct(transform(sequence(min_overlap, size), get_width))
    signatures = names.withColumn("width", explode(widths)).withColumns(
        {"signature": xxhash64(width), "position": lit(-1)}
    )
    position = col("position")
    for step in range(max_width):
        max_pos = (size - greatest(min_overlap, width) + step).cast("int")
        next_positions = when(width > step, sequence(position + 1, max_pos)).otherwise(
            array(position)
        )
        signatures = signatures.withColumn(
            "position", explode(next_positions)
        ).withColumn("signature", xxhash64("signature", get("trigrams", position)))
    max_overlap = (width + size - position - 1).alias("reach")
    return signatures.select(
        "signature", "id", size, max_overlap, *NAME_DIGESTS, "long_digest"
    )


def _digest(column: str, seed: int = 0) -> Column:
    """Aggregate a 64-bit bitmap. Each element flips one bit, so shared ones cancel under XOR."""
    return expr(f"bit_xor(shiftleft(1L, pmod(hash({seed}, {column}), 64)))").alias(
        "digest"
    )


def _long_digest(array_col: str) -> Column:
    """Compute a :func:`_digest` bitmap of an array, ``LONG_DIGEST_WORDS`` words wide."""

    def flip_bit(words: Column, bit: Column) -> Column:
        mask = call_function("shiftleft", lit(1).cast("bigint"), bit % 64)
        index = shiftright(bit, 6)
        return transform(
            words, lambda w, i: when(i == index, w.bitwiseXOR(mask)).otherwise(w)
        )

    bits = transform(
        array_col, lambda element: pmod(F.hash(element), 64 * LONG_DIGEST_WORDS)
    )
    return aggregate(
        bits, array_repeat(lit(0).cast("bigint"), LONG_DIGEST_WORDS), flip_bit
    )


def _passes_long_digest_filter(threshold: Fraction) -> Column:
    """Return false if the digests of two long names differ in too many bits to be similar."""
    left = col("long_digest_a")
    right = col("long_digest_b")
    word_indices = range(LONG_DIGEST_WORDS)
    distance = sum(_hamming_distance(get(left, i), get(right, i)) for i in word_indices)
    return (
        left.isNull() | right.isNull() | _within_difference_bound(distance, threshold)
    )


def _hamming_distance(left: Column, right: Column) -> Column:
    return bit_count(left.bitwiseXOR(right))


def _within_difference_bound(distance: Column, threshold: Fraction) -> Column:
    """Check whether two sets can be similar given a symmetric difference of size ``distance``."""
    max_ratio = (1 - threshold) / (1 + threshold)
    total_size = col("size_a") + col("size_b")
    return (
        distance.cast("bigint") * max_ratio.denominator
        <= total_size * max_ratio.numerator
    )


def _candidate_pairs(
    entries: DataFrame,
    keys: list[str],
    digests: Sequence[str],
    num_sets: int,
    threshold: Fraction,
) -> DataFrame:
    """Generate candidate set pairs, one row per shared prefix key, with the smaller set as ``a``.

    ``reach`` is the upper bound on a pair's overlap if the entry is their first common one.
    Rows per salt bucket scale with ``num_sets`` to keep the replication of each entry bounded.
    """
    size, max_overlap = col("size"), col("reach")
    smaller = _suffix_columns(
        entries.where(_is_similar(max_overlap, size, size, threshold)), "a", keys
    )
    larger = _suffix_columns(
        entries.where(_is_similar(max_overlap, max_overlap, size, threshold)), "b", keys
    )
    size_a, size_b = col("size_a"), col("size_b")
    distances = (
        _hamming_distance(col(f"{name}_a"), col(f"{name}_b")) for name in digests
    )
    is_ordered = (size_a < size_b) | ((size_a == size_b) & (col("id_a") < col("id_b")))
    # Keep the join's inner loop to numeric comparisons. IDs are read for the few pairs that pass.
    return (
        salted_join(
            smaller, larger, keys, "id_a", max(ROWS_PER_SALT, num_sets // MAX_SALTS)
        )
        .where(
            reduce(
                and_, (_within_difference_bound(dist, threshold) for dist in distances)
            )
        )
        .where(_is_similar(least("reach_a", "reach_b"), size_a, size_b, threshold))
        .withColumn("is_ordered", evaluate_once(is_ordered))
        .where("is_ordered")
    )


def _is_similar(
    overlap: Column, size_a: Column, size_b: Column, threshold: Fraction
) -> Column:
    return (
        overlap * threshold.denominator
        >= (size_a + size_b - overlap) * threshold.numerator
    )


def _jaccard(overlap: Column) -> Column:
    return overlap / (col("size_a") + col("size_b") - overlap)


def _trigrams(name: str) -> Column:
    # The last dot consumes a whole code point, so no match starts inside a surrogate pair.
    return array_distinct(regexp_extract_all(name, lit("(?=(...))."), 1))


def _suffix_columns(df: DataFrame, side: str, keys: list[str]) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"{name}_{side}" for name in df.columns if name not in keys}
    )
