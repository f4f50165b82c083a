"""Test the command-line interface."""

import pyarrow.parquet as pq
import pytest

from replaylake.cli import main
from replaylake.jobs import JOBS
from tests.builders import write_input_file, make_input_table


def test_jobs_command_lists_every_job_with_description(capsys):
    main(["jobs"])
    job_lines = [
        line.split() for line in capsys.readouterr().out.splitlines() if line[0] == " "
    ]
    assert [words[0] for words in job_lines if len(words) > 3] == list(JOBS)


def test_job_that_writes_requires_warehouse_dir(capsys):
    with pytest.raises(SystemExit):
        main(["run", "load_rounds", "--data-dir", "anywhere"])
    assert "--warehouse-dir" in capsys.readouterr().err


def test_list_load_compact_and_query(warehouse, tmp_path):
    archive = tmp_path / "landing" / "2022-01-05" / "m1.rar"
    archive.parent.mkdir(parents=True)
    archive.write_bytes(b"made up")
    rounds = make_input_table(
        "raw_rounds", [{"start_tick": 1, "ct_freeze_time_end_eq_val": 5000}]
    )
    write_input_file(tmp_path, "raw_rounds", rounds)
    data_dir = str(tmp_path)

    main(
        [
            "landing",
            f"{data_dir}/landing",
            "--output",
            f"{data_dir}/landed_files.parquet",
        ]
    )
    warehouse_args = ["--warehouse-dir", warehouse.root]
    output_path = str(tmp_path / "result")
    load_args = ["run", "load_rounds", "--data-dir", data_dir, *warehouse_args]
    main([*load_args, "--first-date", "2022-01-04", "--buy-bands", "unused:inf"])
    main(
        [
            *load_args,
            "--first-date",
            "2022-01-05",
            "--buy-bands",
            "low:5000,semi_eco:inf",
        ]
    )
    main([*load_args, "--buy-bands", "unused:inf"])
    main(["compact", "rounds", *warehouse_args])
    query = "SELECT matchID, ctBuyType FROM Rounds"
    main(["sql", query, "--camel-case", "--output", output_path, *warehouse_args])

    assert len(warehouse.table("rounds").batches()) == 1
    assert pq.read_table(output_path).to_pylist() == [
        {"matchID": "m1", "ctBuyType": "semi_eco"}
    ]
