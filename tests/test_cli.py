import pytest

from tallyhouse.cli import main
from tallyhouse.layers import balances, catalog, fact
from tallyhouse.layers.medallion import FEEDS
from tallyhouse.plans import sql
from tallyhouse.plans.index import JOBS
from tests.support import assert_matches_sql, database, to_sorted_tuples


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    main(["jobs"])
    description_by_usage = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert [usage.split()[0] for usage in description_by_usage] == list(JOBS)
    assert "inactive_customers [--day as_of 2025-01-01]" in description_by_usage
    assert all(
        description.endswith(".") for description in description_by_usage.values()
    )


@pytest.mark.parametrize(
    "job",
    [["no_such_job"], ["inactive_customers", "--day", "no_such_day", "2025-01-01"]],
)
def test_run_command_rejects_unknown_job_or_date_parameter(job):
    with pytest.raises(SystemExit):
        main(["run", *job, "--feeds", "anywhere"])


def test_run_command_writes_full_result(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        [
            "run",
            "inactive_customers",
            "--feeds",
            small_dir,
            "--output",
            output_path,
            "--day",
            "as_of",
            "2025-03-15",
        ]
    )
    reference_sql = sql.load_job_sql("inactive_customers").replace(
        "2025-01-01", "2025-03-15"
    )
    assert_matches_sql(
        spark.read.parquet(output_path), database(small_dir), reference_sql
    )


def test_load_follow_and_report_commands_end_to_end(
    spark, lake, small_dir, tmp_path, capsys
):
    feed_args = [
        arg for feed in FEEDS for arg in (f"--{feed}", f"{small_dir}/{feed}.parquet")
    ]
    main(
        [
            "load",
            "--lake",
            lake.root,
            "--batch",
            "first",
            "--executed-at",
            "2025-01-01",
            *feed_args,
        ]
    )
    assert "transacoes: " in capsys.readouterr().out

    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "new.csv").write_text(
        "1;NEW;C;A;2025-01-02 08:00:00;12.5;CREDITO;APP;;;2025-01-03\n"
    )
    main(
        [
            "follow",
            "--lake",
            lake.root,
            "--landing",
            str(landing_dir),
            "--format",
            "csv",
            "--option",
            "sep",
            ";",
        ]
    )
    fact_table = lake.gold(fact.FACT)
    assert to_sorted_tuples(
        fact_table.written_by(fact_table.batches()[-1]).select(
            "id_transacao", "valor_transacao"
        )
    ) == [("NEW", 12.5)]
    assert to_sorted_tuples(
        lake.gold(balances.BALANCES)
        .read()
        .where("id_conta = 'A'")
        .select("closing_balance")
    ) == [(12.5,)]

    main(
        [
            "report",
            "--lake",
            lake.root,
            "--batch",
            "reports",
            "--database",
            "from_the_command_line",
        ]
    )
    assert len(capsys.readouterr().out.splitlines()) == len(catalog.STANDARD_REPORTS)
    count_before = spark.table(f"from_the_command_line.{fact.FACT}").count()
    (landing_dir / "newer.csv").write_text(
        "2;NEWER;C;A;2025-01-03 08:00:00;1;CREDITO;APP;;;2025-01-04\n"
    )
    main(
        [
            "follow",
            "--lake",
            lake.root,
            "--landing",
            str(landing_dir),
            "--format",
            "csv",
            "--option",
            "sep",
            ";",
        ]
    )
    assert (
        count_before + 1
        == spark.table(f"from_the_command_line.{fact.FACT}").count()
        == fact_table.read().count()
    )
