import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from spokehouse import cli
from spokehouse.catalog import find_jobs
from spokehouse.entities import ENTITIES, USERS
from tests.records import make_csv_line
from tests.support import assert_rows


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["no_such_job", "data"], "there is no job"),
        (["device_reuse", "data", "--year", "2025"], "takes no --year"),
    ],
)
def test_invalid_arguments_exit_with_descriptive_error(arguments, message):
    with pytest.raises(SystemExit, match=message):
        cli.main(["run", *arguments])


@pytest.fixture
def stage(tmp_path):
    stage_dir = tmp_path / "stage"
    for entity in ENTITIES:
        (stage_dir / entity.name.title()).mkdir(parents=True)
        (stage_dir / entity.name.title() / "master.csv").write_text(
            f"header\n{make_csv_line(entity)}\n"
        )
    return stage_dir


def test_sql_enforces_role_based_access_control(spark, stage, tmp_path):
    warehouse_dir = str(tmp_path / "house")
    (stage / "Users" / "more.csv").write_text(
        f"header\n{make_csv_line(USERS, user_id='U2', city='Quelmora')}\n"
    )
    cli.main(["refresh", warehouse_dir, "--stage", str(stage)])

    def run_query(role, query):
        output_dir = str(tmp_path / f"result-{len(list(tmp_path.iterdir()))}")
        cli.main(["sql", warehouse_dir, query, "--role", role, "--output", output_dir])
        return spark.read.parquet(output_dir)

    assert_rows(
        run_query("ACCOUNTADMIN", "SELECT DISTINCT email FROM users_valid"),
        [("rider@example.com",)],
    )
    assert_rows(
        run_query("Quelmora", "SELECT user_id, email FROM dim_users"),
        [("U2", "***MASKED***")],
    )
    assert_rows(run_query("ANALYST", "SELECT total FROM kpi_anomaly_score"), [(1,)])
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        run_query("ANALYST", "SELECT email FROM raw_users")


def test_fact_task_requires_validated_dimensions(stage, tmp_path):
    warehouse_dir = str(tmp_path / "house")
    cli.main(["ingest", str(stage), warehouse_dir, "--drain"])
    with pytest.raises(StreamingQueryException, match="refresh the warehouse first"):
        cli.main(["follow", "facts", warehouse_dir, "--drain"])
