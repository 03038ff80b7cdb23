"""Network analysis queries. Each takes a SparkSession and a landing or project directory."""

from pyspark.sql import DataFrame, SparkSession

from stakeline.network import chains, communities, pairs
from stakeline.plans.project import open_history


def owner_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agency's chain per date: its connected component over shared owner IDs."""
    return chains.owner_chains(chains.chain_members(_connecting_rows(spark, data_dir)))


def chain_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each chain with its predecessors in the previous roster snapshot."""
    return chains.chain_growth(chains.chain_members(_connecting_rows(spark, data_dir)))


def chains_by_owner_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build chains by owner name and report where they differ from the ID-based chains."""
    return chains.chains_by_owner_name(_connecting_rows(spark, data_dir))


def owner_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve owner IDs that refer to the same entity, based on the names they were filed under."""
    return chains.owner_identities(open_history(spark, data_dir).rosters())


def ownership_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect densely connected communities of agencies that may each form one roll-up."""
    return communities.ownership_communities(open_history(spark, data_dir).pooled())


def co_investor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of financial owners that invest in the same agencies at the same time."""
    return pairs.co_investor_pairs(open_history(spark, data_dir).pooled())


def similar_owner_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of owner names that are probably misspellings of each other."""
    return pairs.similar_owner_names(open_history(spark, data_dir).rosters())


def similar_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of agencies whose owners and officers largely overlap."""
    return pairs.similar_rosters(open_history(spark, data_dir).pooled())


def _connecting_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    history = open_history(spark, data_dir)
    return chains.connecting_rows(history.rosters(), history.enrollments())
