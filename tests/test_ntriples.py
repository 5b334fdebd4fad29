import pytest

from serialis import GraphStore
from serialis.plans.graph import exchange_graph_as_rdf
from tests.support import to_multiset


def test_rdf_exchange_is_idempotent(spark, awkward_dir, tmp_path):
    output_paths = str(tmp_path / "files"), str(tmp_path / "store")
    first_result = to_multiset(exchange_graph_as_rdf(spark, awkward_dir, *output_paths))
    assert (
        to_multiset(exchange_graph_as_rdf(spark, awkward_dir, *output_paths))
        == first_result
    )
    assert GraphStore(spark, output_paths[1]).triples().count() == first_result.total()
