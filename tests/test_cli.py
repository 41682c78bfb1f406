import pytest

from tests.comparing import assert_same_rows, run_sql_query
from trendspark import cli
from trendspark.plans.datasets_sql import LABELLED_DATASET
from trendspark.sources.tables import open_table, read_table, table_path


def run(command: str) -> int:
    return cli.main(command.split())


def test_chained_commands_build_labelled_dataset(spark, data_dir, output):
    assert run(f"change-log --data {data_dir} --output {output}/changes") == 0
    assert (
        run(
            f"feature-table --data {data_dir} --as-of 2025-03-01 --output {output}/features"
        )
        == 0
    )
    assert (
        run(
            f"label --table {output}/features --changes {output}/changes --output {output}/labelled"
        )
        == 0
    )
    assert_same_rows(
        open_table(spark, f"{output}/labelled"),
        run_sql_query(data_dir, LABELLED_DATASET),
    )

    assert run(f"export-csv --table {output}/labelled --output {output}/flat") == 0
    assert run(f"import-dataset --csv {output}/flat --output {output}/imported") == 0
    imported_df = open_table(spark, f"{output}/imported")
    assert_same_rows(
        imported_df, open_table(spark, f"{output}/labelled").to(imported_df.schema)
    )


def test_table_round_trips_through_csv(spark, data_dir, output, capsys):
    assert (
        run(
            f"export-csv --table {table_path(data_dir, 'title_vectors')} --output {output}/csv"
        )
        == 0
    )
    assert (
        run(f"import-csv --csv {output}/csv --table title_vectors --data {output}") == 0
    )
    assert_same_rows(
        read_table(spark, output, "title_vectors"),
        read_table(spark, data_dir, "title_vectors"),
    )
    assert run(f"preview --table {table_path(output, 'title_vectors')} --rows 2") == 0
    assert "only showing top 2 rows" in capsys.readouterr().out


def test_missing_input_logs_error_and_returns_nonzero_exit_code(spark, output, job_log):
    assert run(f"rank-history --data {output} --output {output}") == 1
    assert "There is no table at" in job_log.text


@pytest.mark.parametrize(
    "line", ["", "train --dataset a", "train --dataset a --output b --recipe other"]
)
def test_incomplete_commands_are_rejected(line):
    with pytest.raises(SystemExit):
        run(line)
