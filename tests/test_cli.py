import pytest

from lakestage import cli
from tests.support import table_rows


def test_list_describes_every_job(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == cli.JOBS.keys() and "run_all_feeds" in descriptions


@pytest.mark.parametrize(
    "command",
    [
        "job no_such_job --tables x",
        "job stage_tweets --tables x --zones y",
        "job decode_report_tables --tables x --decoder no.such:reader",
    ],
)
def test_rejects_invalid_arguments(command):
    with pytest.raises(SystemExit):
        cli.main(command.split())


def test_run_fails_on_missing_landing_folder(spark, tmp_path, capsys):
    folder_args = [
        f"--{name}={tmp_path}/{name}" for name in ("landing", "zones", "staging")
    ]
    with pytest.raises(SystemExit):
        cli.main(["run", *folder_args, "--decoder=json"])
    assert "There is no folder" in capsys.readouterr().err


def test_pack_converts_folders_to_file_tables(spark, tmp_path):
    (tmp_path / "txt").mkdir()
    (tmp_path / "txt/_a.csv").write_bytes("é".encode())
    tables_dir = f"{tmp_path}/tables"

    cli.main(["pack", f"--landing={tmp_path}/txt", f"--tables={tables_dir}"])
    cli.main(["pack", f"--structured={tmp_path}", f"--tables={tables_dir}"])

    assert [row[::2] for row in table_rows(tables_dir, "landed_files")] == [
        ("_a.csv", "é".encode())
    ]
    assert [row[::2] for row in table_rows(tables_dir, "structured_files")] == [
        ("txt/_a.csv", "é")
    ]
