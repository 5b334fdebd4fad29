"""Load, match and query catalogues of scholarly journals."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from serialis.plans.registry import JOBS
from serialis.session import build_session
from serialis.sources.inspection import profile_csv_file
from serialis.sources.tables import literal_column
from serialis.stores import uploads
from serialis.stores.catalog import open_stores
from serialis.stores.named import LookupIndex, LookupTable
from serialis.stores.rdf import RdfStore
from serialis.stores.text_index import TextIndex
from serialis.stores.uploads import UploadError, UploadReport

UPLOAD_HANDLERS = {
    "journals": uploads.upload_journals,
    "categories": uploads.upload_categories,
    "journal-graph": uploads.upload_journal_graph,
    "large-listing": uploads.upload_large_listing,
    "large-ranking": uploads.upload_large_ranking,
}

CATALOG_QUERIES = (
    "journals",
    "journals_with_title",
    "journals_published_by",
    "journals_with_license",
    "journals_with_apc",
    "journals_with_seal",
    "journals_in_categories_with_quartile",
    "journals_in_areas_with_license",
    "diamond_journals",
    "categories",
    "areas",
    "categories_with_quartile",
    "categories_assigned_to_areas",
    "areas_assigned_to_categories",
    "entities",
)


def _call_with_args(
    function: Callable[..., DataFrame], *args: Any, **kwargs: Any
) -> DataFrame:
    try:
        inspect.signature(function).bind(*args, **kwargs)
    except TypeError as error:
        raise ValueError(f"{function.__name__}: {error}") from error
    return function(*args, **kwargs)


def _output_result(result_df: DataFrame, options: argparse.Namespace) -> int:
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=60)
    return 0


def _print_report(report: UploadReport) -> int:
    report.raise_for_error()
    print(f"files accepted: {report.files_accepted}, rejected: {report.files_rejected}")
    if report.reason:
        print(f"one reason: {report.reason}")
    for name in report.passed_over:
        print(f"passed over: {name}")
    return 0 if report else 1


def _upload(spark: SparkSession, options: argparse.Namespace) -> int:
    return _print_report(
        UPLOAD_HANDLERS[options.kind](
            spark, options.input, options.store, options.source
        )
    )


def _import_rdf(spark: SparkSession, options: argparse.Namespace) -> int:
    store = RdfStore(spark, options.store)
    return _print_report(
        store.import_files(options.input, one_document=options.one_document)
    )


def _export_rdf(spark: SparkSession, options: argparse.Namespace) -> int:
    RdfStore(spark, options.store).export_files(options.folder)
    return 0


def _search(spark: SparkSession, options: argparse.Namespace) -> int:
    return _output_result(
        TextIndex(spark, options.index).search(options.phrase, options.field), options
    )


def _lookup(spark: SparkSession, options: argparse.Namespace) -> int:
    ids_df = literal_column(spark, "lookup_id", options.ids)
    lookup_cls = LookupIndex if options.index else LookupTable
    return _output_result(lookup_cls(spark, options.table).entities(ids_df), options)


def _profile(spark: SparkSession, options: argparse.Namespace) -> int:
    return _output_result(profile_csv_file(spark, options.file), options)


def _ask(spark: SparkSession, options: argparse.Namespace) -> int:
    catalog = open_stores(
        spark, options.journals, options.categories, by_overlap=options.overlap
    )
    return _output_result(
        _call_with_args(getattr(catalog, options.question), **options.arguments),
        options,
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> int:
    result_df = _call_with_args(
        JOBS[options.job], spark, options.data_dir, **options.arguments
    )
    return _output_result(result_df, options)


def _json_object(text: str) -> dict[str, Any]:
    try:
        return {**json.loads(text)}
    except (ValueError, TypeError):
        raise argparse.ArgumentTypeError(f"{text!r} is not a JSON object") from None


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--arguments", type=_json_object, default={}, help="as a JSON object"
    )
    common_parser.add_argument(
        "--output", help="a new folder to write the result to, as Parquet"
    )
    common_parser.add_argument(
        "--rows", type=int, default=20, help="rows to print without --output"
    )

    parser = argparse.ArgumentParser(prog="serialis", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the ready-made jobs")

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run a job on a folder of tables"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.set_defaults(action=_run)

    upload_parser = subparsers.add_parser(
        "upload", help="load CSV or JSON files into a store"
    )
    upload_parser.add_argument("kind", choices=UPLOAD_HANDLERS)
    upload_parser.add_argument(
        "input", help="a file, a folder, a glob or a .parquet table of files"
    )
    upload_parser.add_argument("store")
    upload_parser.add_argument(
        "--source", type=int, default=1, help="the rank of the files' source"
    )
    upload_parser.set_defaults(action=_upload)

    ask_parser = subparsers.add_parser(
        "ask", parents=[common_parser], help="put a question to uploaded stores"
    )
    ask_parser.add_argument("question", choices=CATALOG_QUERIES)
    ask_parser.add_argument(
        "--journals", nargs="+", default=[], help="journal stores, best first"
    )
    ask_parser.add_argument(
        "--categories", nargs="+", default=[], help="category stores, best first"
    )
    ask_parser.add_argument(
        "--overlap", action="store_true", help="match through any shared ISSN"
    )
    ask_parser.set_defaults(action=_ask)

    search_parser = subparsers.add_parser(
        "search", parents=[common_parser], help="find a phrase in a text index"
    )
    search_parser.add_argument("index")
    search_parser.add_argument("phrase")
    search_parser.add_argument("--field", help="title or publisher; both by default")
    search_parser.set_defaults(action=_search)

    lookup_parser = subparsers.add_parser(
        "lookup", parents=[common_parser], help="resolve ids in a lookup table"
    )
    lookup_parser.add_argument("table")
    lookup_parser.add_argument("ids", nargs="+")
    lookup_parser.add_argument(
        "--index", action="store_true", help="the table is a lookup index"
    )
    lookup_parser.set_defaults(action=_lookup)

    profile_parser = subparsers.add_parser(
        "profile", parents=[common_parser], help="describe a CSV file's columns"
    )
    profile_parser.add_argument("file")
    profile_parser.set_defaults(action=_profile)

    import_parser = subparsers.add_parser(
        "import-rdf", help="merge N-Triples files into a store"
    )
    import_parser.add_argument("input")
    import_parser.add_argument("store")
    import_parser.add_argument(
        "--one-document", action="store_true", help="files share blank nodes"
    )
    import_parser.set_defaults(action=_import_rdf)

    export_parser = subparsers.add_parser(
        "export-rdf", help="write such a store as N-Triples files"
    )
    export_parser.add_argument("store")
    export_parser.add_argument("folder")
    export_parser.set_defaults(action=_export_rdf)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name}: {job.__doc__.splitlines()[0]}")
        return 0
    try:
        return options.action(build_session(), options)
    except (AnalysisException, UploadError, ValueError) as error:
        print(f"serialis: {error}", file=sys.stderr)
        return 1
