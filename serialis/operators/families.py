"""Cluster co-occurring print, online and former ISSNs into journal families."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serialis.functions.identifiers import linkable_issns
from serialis.functions.text import normalize_names
from serialis.operators.keyed import skew_join
from serialis.operators.networks import connected_components, compute_label_distances
from serialis.operators.records import usable
from serialis.sources.workspace import materialize


def _build_issn_groups(identifiers_df: DataFrame) -> DataFrame:
    groups = identifiers_df.select(
        F.sort_array(linkable_issns("identifiers")).alias("nodes")
    )
    return materialize(groups.distinct())


def _select_listing_identifiers(listing: DataFrame) -> DataFrame:
    return listing.select(F.split("journal_ids", ",").alias("identifiers"))


def cluster_issns(listing: DataFrame, records: DataFrame) -> DataFrame:
    """Return each ISSN in the listing and records with its cluster id (smallest ISSN) and size."""
    groups = _build_issn_groups(
        _select_listing_identifiers(listing).union(records.select("identifiers"))
    )
    components = materialize(connected_components(groups))
    cluster_sizes = components.groupBy("component").agg(
        F.count("*").alias("cluster_size")
    )
    clustered = skew_join(components, cluster_sizes, ["component"])
    return clustered.selectExpr(
        "node AS issn", "component AS cluster_id", "cluster_size"
    )


def propagate_categories(listing: DataFrame, records: DataFrame) -> DataFrame:
    """Propagate categories between ISSNs that share a listing row, with distances in ``hops``."""
    seed_labels = usable(records).select(
        F.explode(linkable_issns("identifiers")).alias("node"),
        F.explode(normalize_names("categories.id")).alias("label"),
    )
    distances = compute_label_distances(
        _build_issn_groups(_select_listing_identifiers(listing)), seed_labels
    )
    return distances.withColumnsRenamed({"node": "issn", "label": "category_key"})
