"""Load, match and query catalogues of scholarly journals on Spark."""

from serialis.catalog import Catalog
from serialis.operators.journals import clean_rows
from serialis.session import build_session
from serialis.sources.inspection import profile_csv_file
from serialis.stores.catalog import CatalogStore, open_stores
from serialis.stores.graph import GraphStore
from serialis.stores.named import (
    GraphTable,
    LookupIndex,
    LookupTable,
    RankingTable,
    open_tables,
)
from serialis.stores.rdf import RdfStore
from serialis.stores.text_index import TextIndex

__all__ = [
    "Catalog",
    "CatalogStore",
    "GraphStore",
    "GraphTable",
    "LookupIndex",
    "LookupTable",
    "RankingTable",
    "RdfStore",
    "TextIndex",
    "build_session",
    "clean_rows",
    "open_stores",
    "open_tables",
    "profile_csv_file",
]
