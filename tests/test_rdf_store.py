"""Test import and export of third-party RDF files, using synthetic data."""

from serialis import RdfStore
from serialis.operators.graph import to_triples
from tests.support import to_multiset, values
from tests.watching import watching

EXTERNAL_NTRIPLES = r"""
# Terms of every kind.
<urn:a> <urn:p> "1" .
<urn:a> <urn:p> "1"^^<urn:type> .
<urn:a>	<urn:p>  "1"@en-GB.  # A note
<urn:a> <urn:p> "urn:b" .
<urn:a> <urn:p> <urn:b> .
<urn:a> <urn:p> <urn:b> .
<urn:a> <urn:p> "_:a" .
<urn:é\u0020x> <urn:p> "\"\\n\n\r\t\U0001F600 $1 ."@fr .
<urn:a> <urn:p> _:a .
_:a <https://schema.org/name> "Node" .
"""
EXPECTED_TERMS = [
    ("urn:a", "literal", "1", None, None),
    ("urn:a", "literal", "1", "urn:type", None),
    ("urn:a", "literal", "1", None, "en-GB"),
    ("urn:a", "literal", "urn:b", None, None),
    ("urn:a", "iri", "urn:b", None, None),
    ("urn:a", "literal", "_:a", None, None),
    ("urn:é x", "literal", '"\\n\n\r\t😀 $1 .', None, "fr"),
    ("urn:a", "blank", "Node", None, None),
]


def write_input_files(folder, **texts):
    folder.mkdir()
    for name, text in texts.items():
        (folder / f"{name}.nt").write_bytes(
            text if isinstance(text, bytes) else text.encode()
        )
    return folder


def get_blank_nodes(store):
    return set(values(store.statements().where("term_kind = 'blank'"), "object_value"))


def test_external_file_round_trips_through_import_and_export(spark, tmp_path):
    first_store, second_store = (
        RdfStore(spark, tmp_path / name) for name in ("first", "second")
    )
    assert (
        first_store.import_files(
            write_input_files(tmp_path / "inbox", foreign=EXTERNAL_NTRIPLES)
        ).files_accepted
        == 1
    )
    assert to_multiset(
        first_store.descriptions().drop("predicate", "node_links")
    ) == to_multiset(EXPECTED_TERMS)

    for _ in range(2):
        first_store.export_files(tmp_path / "export")
    assert spark.read.text(str(tmp_path / "export")).count() == len(EXPECTED_TERMS) + 1
    statements = to_multiset(first_store.statements())
    for store in (first_store, second_store):
        assert store.import_files(tmp_path / "export")
        assert to_multiset(store.statements()) == statements


def test_blank_node_labels_are_scoped_to_their_document(spark, tmp_path, configure):
    configure({"spark.sql.files.maxRecordsPerFile": "1"})
    texts = {
        name: f"<urn:{name}> <urn:p> _:a .\n<urn:{name}> <urn:q> _:a ." for name in "xy"
    }
    multi_doc_store, reimported_store, single_doc_store = (
        RdfStore(spark, tmp_path / name) for name in ("apart", "again", "joined")
    )
    multi_doc_store.import_files(write_input_files(tmp_path / "inbox", **texts))
    multi_doc_store.import_files(write_input_files(tmp_path / "renamed", z=texts["x"]))
    assert values(multi_doc_store.descriptions(), "node_links") == [2] * 4

    multi_doc_store.export_files(tmp_path / "export")
    assert reimported_store.import_files(tmp_path / "export").files_accepted == 4
    single_doc_store.import_files(tmp_path / "inbox", one_document=True)
    assert (
        get_blank_nodes(reimported_store) == get_blank_nodes(multi_doc_store)
        and len(get_blank_nodes(single_doc_store)) == 1
    )


def test_malformed_line_quarantines_entire_file(spark, tmp_path):
    valid_line = "<urn:a> <urn:p> <urn:b> .\n"
    malformed_lines = [
        '<a> <b> "c',
        "<a> <b> <c>@en .",
        '"a" <b> <c> .',
        "<a b> <c> <d> .",
        '<a> <b> "\\x" .',
    ]
    malformed_files = {
        f"bad{i}": valid_line.replace("urn:b", "urn:c") + line
        for i, line in enumerate(malformed_lines)
    }
    store = RdfStore(spark, tmp_path / "store")
    input_dir = write_input_files(
        tmp_path / "inbox",
        good=valid_line,
        latin=b'<a> <b> "\xe9" .',
        **malformed_files,
    )
    report = store.import_files(input_dir)

    assert (report.files_accepted, report.files_rejected) == (1, 6)
    assert values(store.statements(), "object_value") == ["urn:b"]
    assert all("N-Triples" in reason for reason in values(store.quarantine(), "reason"))


def test_import_writes_no_staging_copy_and_export_supports_compression(spark, tmp_path):
    def get_total_bytes(folder, pattern):
        return sum(file.stat().st_size for file in (tmp_path / folder).rglob(pattern))

    text = "".join(
        f'<urn:journal:{i}> <urn:title> "Title {i}" .\n' for i in range(20_000)
    )
    first_store, second_store = (
        RdfStore(spark, tmp_path / name) for name in ("first", "second")
    )
    with watching(spark) as metrics:
        first_store.import_files(write_input_files(tmp_path / "inbox", titles=text))
    assert metrics.bytes_written < 1.2 * get_total_bytes("first", "*.parquet")

    for _ in range(2):
        first_store.export_files(tmp_path / "export", compression="gzip")
    assert 0 < get_total_bytes("export", "part-*") < len(text) / 5
    assert values(spark.read.text(str(tmp_path / "export")), "value") == sorted(
        text.splitlines()
    )
    second_store.import_files(tmp_path / "export")
    assert to_multiset(second_store.statements()) == to_multiset(
        first_store.statements()
    )
