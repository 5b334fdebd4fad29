import json

from serialis import Catalog, LookupTable, TextIndex
from serialis.cli import main
from serialis.plans.registry import JOBS
from tests.support import make_csv_text, make_listing_df, make_category_record, values


def test_jobs_command_lists_every_job_with_description(capsys):
    assert main(["jobs"]) == 0
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(JOBS)


def test_ask_command_queries_uploaded_data(spark, tmp_path):
    (tmp_path / "a.csv").write_text(make_csv_text("Top", "Lesser"))
    records = [
        make_category_record(["1000-0000"], [("Sleep", "Q1")]),
        make_category_record(["1000-0001"], [("Sleep", "Q3")]),
    ]
    (tmp_path / "a.json").write_text(json.dumps(records))
    journals_path, categories_path, output_path = (
        str(tmp_path / name) for name in ("j", "c", "answer")
    )

    assert main(["upload", "journals", str(tmp_path / "a.csv"), journals_path]) == 0
    assert (
        main(["upload", "categories", str(tmp_path / "a.json"), categories_path]) == 0
    )
    query_args = [
        "diamond_journals",
        "--arguments",
        '{"categories": "sleep", "quartiles": ["Q1"]}',
    ]
    store_args = ["--journals", journals_path, "--categories", categories_path]
    assert main(["ask", *query_args, *store_args, "--output", output_path]) == 0
    assert values(spark.read.parquet(output_path), "title") == ["Top"]


def test_run_command_prints_job_result(spark, awkward_dir, capsys):
    arguments = ["--arguments", '{"title": "Journal of Ecology"}']
    assert main(["run", "journals_with_exact_title", awkward_dir, *arguments]) == 0
    assert "Journal of Ecology" in capsys.readouterr().out


def test_errors_are_reported_with_nonzero_exit_code(spark, tmp_path, capsys):
    data_dir = str(tmp_path)
    error_cases = {
        "PATH_NOT_FOUND": ["upload", "journals", f"{data_dir}/absent.csv", data_dir],
        "nothing has been uploaded": ["ask", "journals", "--journals", data_dir],
        "unexpected keyword": [
            "run",
            "all_areas",
            data_dir,
            "--arguments",
            '{"colour": 1}',
        ],
    }
    for message, command in error_cases.items():
        assert main(command) == 1
        assert message in capsys.readouterr().err


def test_profile_and_rdf_commands(spark, tmp_path, capsys):
    (tmp_path / "a.csv").write_text("size\n4")
    (tmp_path / "a.nt").write_text('<urn:a> <urn:p> "b"@en .')
    assert main(["profile", str(tmp_path / "a.csv")]) == 0
    assert "integer" in capsys.readouterr().out
    assert main(["import-rdf", str(tmp_path / "a.nt"), str(tmp_path / "store")]) == 0
    assert main(["export-rdf", str(tmp_path / "store"), str(tmp_path / "out")]) == 0
    assert values(spark.read.text(str(tmp_path / "out")), "value") == [
        '<urn:a> <urn:p> "b"@en .'
    ]


def test_search_and_lookup_commands(spark, tmp_path, table_name, capsys):
    listing_df = make_listing_df(spark, {"issn": "1000-0001", "title": "Sleep Letters"})
    TextIndex(spark, tmp_path).add(listing_df)
    LookupTable(spark, table_name).publish(Catalog(spark, (listing_df,)))
    assert main(["search", str(tmp_path), "p let"]) == 0
    assert "1000-0001" in capsys.readouterr().out
    assert main(["lookup", table_name, "1000-0001"]) == 0
    assert "Sleep Letters" in capsys.readouterr().out
