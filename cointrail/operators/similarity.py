"""A Jaccard similarity join that finds pairs of addresses with nearly identical funders.

1. Identical funder sets are deduplicated, so that each distinct set is processed only once.
2. Two sets become candidates only if they match on a MinHash LSH band *and* share one of their
   rarest funders (prefix filtering). Banding alone would pair up the many sets with one very common
   funder, and prefix filtering alone the many sets drawn from one pool of high-frequency funders.
3. Candidates are verified exactly, then expanded to their addresses.

No set is ever collected into one row, so an address may have any number of funders.
"""

from fractions import Fraction
from math import ceil, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cointrail.ledger import ADDRESS_KEY, Ledger
from cointrail.operators import address_codes
from cointrail.operators.flows import get_payment_pairs
from cointrail.scaling.ordering import with_running_aggregates
from cointrail.scaling.skew import HotKeys, lookup_join, tiled_join
from cointrail.sources.scratch import materialize, materialize_if_large, scope

HASHES_PER_BAND = 3

# The probability that no band matches for a pair exactly at the threshold.
FALSE_NEGATIVE_RATE = 0.001

_SET_KEYS = ["set_id"]


def find_similar_funder_sets(
    ledger: Ledger, min_jaccard: float = 0.8, min_funders: int = 5
) -> DataFrame:
    """Return `(address_a, address_b, shared_count, jaccard)`, with exact metrics for each pair."""
    if not 0 < min_jaccard < 1:
        raise ValueError(f"min_jaccard must lie between 0 and 1, not {min_jaccard}")
    threshold = Fraction(min_jaccard).limit_denominator(10_000)
    with scope(ledger.output_rows.sparkSession) as persist_result:
        encoded_ledger, address_lookup = address_codes.encode(ledger)
        pairs = _find_similar_pairs(encoded_ledger, threshold, min_funders)
        return persist_result(
            address_codes.decode(
                pairs, address_lookup, ["address", "other"]
            ).selectExpr(
                "least(address, other) AS address_a",
                "greatest(address, other) AS address_b",
                "shared_count",
                "jaccard",
            )
        )


def _find_similar_pairs(
    ledger: Ledger, threshold: Fraction, min_funders: int
) -> DataFrame:
    funding_edges = materialize(get_payment_pairs(ledger).toDF("funder", "address"))
    # A partial signature is far larger than a funder, so only hot keys are aggregated map-side.
    hot_edges, cold_edges = HotKeys.measure(funding_edges, ADDRESS_KEY).split(
        funding_edges, ADDRESS_KEY
    )
    signatures = _compute_signatures(
        cold_edges.repartition(*ADDRESS_KEY), threshold
    ).union(_compute_signatures(hot_edges, threshold))
    signatures = materialize(signatures.filter(F.col("size") >= min_funders))
    distinct_sets = signatures.groupBy("set_id", "size", "bands").agg(
        F.min("address").alias("address")
    )
    members = materialize_if_large(
        lookup_join(funding_edges, distinct_sets.drop("bands"), ADDRESS_KEY).select(
            "set_id", "size", "funder"
        )
    )
    candidates = materialize(
        _generate_candidate_pairs(
            members, distinct_sets.select("set_id", "bands"), threshold
        )
    )
    self_pairs = distinct_sets.selectExpr(
        "set_id", "set_id AS other_set", "size AS shared_count", "1D AS jaccard"
    )
    set_pairs = _verify_candidate_pairs(candidates, members, threshold).unionByName(
        self_pairs
    )
    return _expand_to_address_pairs(set_pairs, signatures.select("set_id", "address"))


def _compute_signatures(funding_edges: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute the size, 128-bit fingerprint and MinHash bands of each address's funder set."""
    band_count = ceil(log(FALSE_NEGATIVE_RATE) / log(1 - threshold**HASHES_PER_BAND))
    bands = (
        ", ".join(
            f"min(xxhash64({band}, {row}, funder))" for row in range(HASHES_PER_BAND)
        )
        for band in range(band_count)
    )
    fingerprint_parts = (
        f"unhex(lpad(hex(bit_xor(xxhash64({seed}, funder))), 16, '0'))"
        for seed in (1, 2)
    )
    return funding_edges.groupBy("address").agg(
        F.count("*").alias("size"),
        F.concat(*map(F.expr, fingerprint_parts)).alias("set_id"),
        F.array(*(F.expr(f"xxhash64({band})") for band in bands)).alias("bands"),
    )


def _generate_candidate_pairs(
    members: DataFrame, bands: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return candidate pairs as `(set_id, size, other_set, other_size)`, the smaller set first.

    Prefix filtering is lossless: if two sets share enough funders, the rarest shared one is in both
    prefixes (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008).
    """
    frequencies = members.groupBy("funder").agg(F.count("*").alias("frequency"))
    members_with_frequency = lookup_join(members, frequencies, ["funder"])
    ranked = with_running_aggregates(
        members_with_frequency,
        _SET_KEYS,
        ["frequency", "funder"],
        sums={"rarer": F.lit(1)},
    )
    suffix_size = F.expr("size - rarer")
    prefixes = ranked.filter(
        (F.col("frequency") > 1)
        & _ratio_at_least(suffix_size, F.col("size"), threshold)
    )
    join_keys = ["funder", "band"]
    probes = materialize_if_large(
        lookup_join(prefixes, bands, _SET_KEYS).select(
            "set_id", "size", "rarer", "funder", F.explode("bands").alias("band")
        )
    )
    # The smaller set must share a larger fraction of its funders, so a shorter prefix suffices.
    smaller_probes = probes.filter(
        _ratio_at_least(suffix_size, F.col("size"), 2 * threshold / (1 + threshold))
    )
    larger_probes = probes.selectExpr(
        "set_id AS other_set", "size AS other_size", *join_keys
    )
    return (
        tiled_join(smaller_probes, larger_probes, join_keys)
        .filter("size < other_size OR (size = other_size AND set_id < other_set)")
        .filter(_ratio_at_least(F.col("size"), F.col("other_size"), threshold))
        .select("set_id", "size", "other_set", "other_size")
        .distinct()
    )


def _verify_candidate_pairs(
    candidates: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compute each candidate pair's exact Jaccard similarity and filter by `threshold`."""
    members = members.select("set_id", "funder")
    union_size = F.expr("size + other_size - shared_count")
    return (
        tiled_join(candidates, members, _SET_KEYS)
        .join(members.toDF("other_set", "funder"), ["other_set", "funder"])
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("shared_count"))
        .filter(_ratio_at_least(F.col("shared_count"), union_size, threshold))
        .withColumn("jaccard", F.col("shared_count") / union_size)
        .drop("size", "other_size")
    )


def _expand_to_address_pairs(
    set_pairs: DataFrame, set_addresses: DataFrame
) -> DataFrame:
    """Expand each pair of funder sets to all pairs of addresses that have those sets."""
    left_expanded = tiled_join(set_pairs, set_addresses, _SET_KEYS)
    return (
        tiled_join(
            left_expanded, set_addresses.toDF("other_set", "other"), ["other_set"]
        )
        .filter("set_id != other_set OR address < other")
        .select("address", "other", "shared_count", "jaccard")
    )


def _ratio_at_least(count: Column, total: Column, threshold: Fraction) -> Column:
    """Test `count / total >= threshold` in integer arithmetic, so exact boundary values qualify."""
    return count * threshold.denominator >= total * threshold.numerator
