import shlex

import pyarrow.parquet as pq
import pytest

from tests.small_shop import USERS, write_exports
from tillroll import cli
from tillroll.queries import all_queries


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("TILLROLL_ROOT", str(tmp_path))
    return lambda command: cli.run(
        spark, cli.build_parser().parse_args(shlex.split(command))
    )


def test_refresh_is_strict_by_default(run, tmp_path):
    write_exports(tmp_path, users=[*USERS, "[]"])
    assert run("refresh") == cli.STOPPED
    assert run(f"refresh --lenient --warehouse {tmp_path}/elsewhere") == 0
    assert (tmp_path / "elsewhere" / "dim_users").is_dir()


def test_list_prints_every_query_with_description(capsys):
    assert cli.main(["list"]) == 0
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in entries] == list(all_queries())
