"""Allows or blocks pages based on URL rules and a domain blocklist.

Each URL expands to a few lookup keys: its host and parent domains, alone and with each path prefix
that has the length of some rule's path. The keys of all pages form the universe of a Bloom filter
cascade over the rules and the blocklist. Pages are then matched exactly, without being shuffled.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    isnotnull,
    left,
    length,
    lit,
    regexp_extract,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
)

from stakeline.errors import SizeLimitExceededError
from stakeline.llm.bloom_cascade import MAX_CASCADE_BYTES, build_cascade
from stakeline.llm.frames import temp_column_name
from stakeline.runtime.scratch import materialize
from stakeline.runtime.skew import join_lookup
from stakeline.runtime.small_tables import collect_bounded

# Host name keywords that indicate gambling, adult, pill, advertising and spam sites.
SUSPECT_WORDS = tuple(
    "casino poker bets betting adult porn xxx pills viagra ads spam".split()
)

_URL = r"://([^/?#]*)([^?#]*)"
# A key consists of one of these prefixes, followed by a domain and a path.
_ALLOWED, _BLOCKED, _LISTED = "+", "-", "!"


def url_host() -> Column:
    """Extract the ASCII-lowercased host of ``url``: from the first ``://`` to ``/``, ``?`` or ``#``."""
    return _lower_ascii(_url_part(1))


def url_path() -> Column:
    """Extract the path of ``url``: everything after the host, up to ``?`` or ``#``."""
    return _url_part(2)


def suspect_domains(
    pages: DataFrame, keywords: Sequence[str] = SUSPECT_WORDS
) -> DataFrame:
    """Build a blocklist of each ``domain`` in the corpus whose first label contains a keyword."""
    label_pattern = rf"(?:[^.]*[^a-z.])?(?:{'|'.join(keywords)})(?![a-z])"
    domain = regexp_extract("host", rf"(?s)(?:^|\.)({label_pattern}[^.]*\..*)", 1)
    hosts_df = pages.select(url_host().alias("host"))
    return hosts_df.select(domain.alias("domain")).where(col("domain") != "").distinct()


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame,
    max_cascade_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, the applied ``rule`` and the ``verdict`` to every row of ``pages``.

    A rule has a ``host``, a ``path`` and a ``verdict`` of allow or block. It matches URLs on that
    host or its subdomains by path prefix. The longest matching rule applies, and block wins ties.
    If no rule matches, a page is blocked when its host falls under a ``domain`` in the blocklist.

    A URL that is null or lacks ``://`` has an empty host and path, and is allowed. Duplicate rows
    get the same verdict. Entries without a host or verdict are ignored, and a null rule path matches
    any path. If the cascade would exceed ``max_cascade_bytes``, falls back to an equivalent join.
    """
    entries_df = materialize(_entries(rules, blocklist), "url-lists")
    lookup_keys = _url_lookup_keys(entries_df)
    parsed_df = pages.withColumns({"host": url_host(), "path": url_path()})
    matches_col = temp_column_name()
    try:
        cascade = build_cascade(
            entries_df, parsed_df.select(lookup_keys.alias("keys")), max_cascade_bytes
        )
        matched_df = parsed_df.withColumn(
            matches_col, cascade.listed_among(lookup_keys)
        )
    except SizeLimitExceededError:
        candidates_df = (
            parsed_df.select("host", "path")
            .distinct()
            .withColumn("key", explode(lookup_keys))
        )
        matched_keys_df = join_lookup(
            candidates_df, entries_df.select("key"), ["key"], "left_semi"
        )
        keys_by_url_df = matched_keys_df.groupBy("host", "path").agg(
            collect_set("key").alias(matches_col)
        )
        matched_df = join_lookup(parsed_df, keys_by_url_df, ["host", "path"], "left")
    return matched_df.withColumns(_verdict_columns(col(matches_col))).drop(matches_col)


def _entries(rules: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Return the ``key``, prefix, label count and path length of each rule and blocklisted domain."""
    verdict = col("verdict")
    prefix = when(verdict == "allow", _ALLOWED).when(verdict == "block", _BLOCKED)
    key_parts_df = rules.select(prefix, "host", coalesce("path", lit("")))
    key_parts_df = key_parts_df.union(blocklist.select(lit(_LISTED), "domain", lit("")))
    return (
        key_parts_df.toDF("sign", "host", "path")
        .where(isnotnull("sign") & (col("host") != ""))
        .select(
            concat("sign", _lower_ascii(col("host")), "path").alias("key"),
            "sign",
            array_size(split("host", r"\.")).alias("labels"),
            length("path").alias("length"),
        )
    )


def _url_lookup_keys(entries_df: DataFrame) -> Column:
    """Build a URL's lookup keys, one per distinct entry shape (prefix, label count, path length)."""
    shapes = collect_bounded(entries_df.drop("key").distinct(), "shapes of URL rules")
    prefixes, label_counts, path_lengths = (
        lit([row[name] for row in shapes]).cast(f"array<{element_type}>")
        for name, element_type in (
            ("sign", "string"),
            ("labels", "int"),
            ("length", "int"),
        )
    )

    def build_key(prefix: Column, shape_index: Column) -> Column:
        domain = call_function(
            "substring_index", col("host"), lit("."), -label_counts[shape_index]
        )
        return concat(prefix, domain, left("path", path_lengths[shape_index]))

    return transform(prefixes, build_key)


def _verdict_columns(matched_keys: Column) -> dict[str, Column]:
    rule_keys = F.filter(matched_keys, lambda key: ~key.startswith(_LISTED))
    ranked_rules = transform(
        rule_keys,
        lambda key: struct(length(key), key.startswith(_BLOCKED), key.alias("key")),
    )
    best_match = array_max(ranked_rules)["key"]
    is_blocked = coalesce(best_match.startswith(_BLOCKED), array_size(matched_keys) > 0)
    return {
        "rule": substr(best_match, lit(2)),
        "verdict": when(is_blocked, "block").otherwise("allow"),
    }


def _url_part(group: int) -> Column:
    return regexp_extract(coalesce(col("url").cast("string"), lit("")), _URL, group)


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
