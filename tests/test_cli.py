import inspect
import re
from pathlib import Path

import pytest

from listinglab import cli
from listinglab.jobs import JOBS
from listinglab.models.registry import ModelRegistry
from listinglab.models.spec import Settings
from listinglab.operators.cleaning import CleaningRules
from tests.support import collect_by_key

ROOT = Path(__file__).parents[1]


def parse_job_call(command: str):
    """Parse a command line into the source and options passed to its job."""
    args = cli.build_parser().parse_args(command.split())
    return cli.resolve_source(args), cli.build_job_options(args)


def test_omitted_options_use_job_defaults():
    parser = cli.build_parser()
    for name, job in JOBS.items():
        parameters = list(inspect.signature(job).parameters.values())[2:]
        assert cli.build_job_options(parser.parse_args([name])) == {
            p.name: p.default for p in parameters
        }


def test_options_set_cleaning_rules_and_boosting_params():
    _, options = parse_job_call(
        "full_rebuild --output-dir out --min-surface 12 --max-depth 3 --one-hot"
    )
    assert options["output_dir"] == "out"
    assert options["rules"] == CleaningRules(min_surface=12)
    assert options["settings"] == Settings(max_depth=3, one_hot=True)


def test_list_options_accept_multiple_values():
    assert parse_job_call("seed_stability --seeds 7 8")[1]["seeds"] == [7, 8]
    _, options = parse_job_call("grid_search_cv --candidates 2,20 4,5,70")
    assert options["candidates"] == [Settings(2, 20), Settings(4, 5, 70)]


def test_table_option_overrides_source_path():
    source, _ = parse_job_call(
        "ingest_new_listings --source in --table new_listings=batch.csv"
    )
    assert source["new_listings"] == "batch.csv"
    assert source["listing_features"] == "in/listing_features.parquet"


@pytest.mark.parametrize(
    "command", ["no_such_job", "null_report --table typo=x", "null_report -x"]
)
def test_invalid_arguments_exit_with_usage_message(command, capsys):
    with pytest.raises(SystemExit):
        parse_job_call(command)
    assert "usage:" in capsys.readouterr().err


def test_help_and_job_list_document_every_job():
    for text in (
        cli.build_parser().format_help(),
        (ROOT / "JOBS.md").read_text("utf-8"),
    ):
        assert all(inspect.getdoc(job).splitlines()[0] in text for job in JOBS.values())


def test_every_job_option_has_help_text():
    parser = cli.build_parser()
    options = {option for name in JOBS for option in vars(parser.parse_args([name]))}
    assert options - set(vars(parser.parse_args(["null_report"]))) == set(
        cli.OPTION_HELP
    )


def test_result_is_printed_or_saved(spark, small, out, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, conf: spark)
    command = ["recent_predictions", "--source", small, "--limit", "2"]
    cli.main(command)
    assert "predicted_price_usd" in capsys.readouterr().out
    cli.main([*command, "--save", out])
    assert set(collect_by_key(spark.read.parquet(out), "position")) == {1, 2}


def test_readme_pipeline_runs_end_to_end(spark, small, out, monkeypatch, reported):
    monkeypatch.setattr(cli, "build_session", lambda master, conf: spark)
    readme = (ROOT / "README.md").read_text("utf-8")
    stages = readme.split("one at a time")[1].split("```")[1]
    for command in re.findall(r"python -m listinglab (.*)", stages):
        resolved_command = re.sub(r"(?<=[ =])store\b", out, command).replace(
            " data", f" {small}"
        )
        cli.main(resolved_command.split())
    assert reported("materialize_online_store")[0]["keys"] > 0
    assert reported("drift_report") == [
        {"written": ["Alquiler", "Venta"], "skipped": []}
    ]

    table_override = f"new_listings={small}/new_listings.parquet"
    cli.main(["retrain_after_merge", "--table", table_override, "--output-dir", out])
    assert sorted(ModelRegistry(spark, out).latest().labels("version")) == [2, 2]
