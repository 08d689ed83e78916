"""Check that the README lists every job, its commands parse and its example runs."""

import re
import shlex
from pathlib import Path

from rowtide import cli, session
from rowtide.plans.catalog import jobs

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def test_every_job_is_listed():
    assert [name for name in jobs() if f"| `{name}` |" not in README] == []


def test_commands_parse():
    commands = re.findall(r"^rowtide (\w+ (?:--|\w+ /).*)", README, re.MULTILINE)
    actions = {
        cli.build_parser().parse_args(shlex.split(command)).action.__name__
        for command in commands
    }
    assert actions == {
        "generate",
        "snapshot",
        "ingest",
        "watch",
        "preview",
        "sql",
        "health",
        "compact",
        "run",
    }


def test_example_runs(spark, given_dir, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(session, "build_session", lambda: spark)
    (example,) = re.findall(r"```python\n(.*?)```", README, re.DOTALL)
    exec(
        example.replace("/data/shop", given_dir).replace("/data/lake", str(tmp_path)),
        {},
    )
    assert sorted(re.findall(r"\| +(\w)\|", capsys.readouterr().out)) == [
        "c",
        "d",
        "r",
        "u",
    ]
