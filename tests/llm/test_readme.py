"""Tests that the README example and CLI run, and that the rest of the library does not depend on rowtide.llm."""

import re
from pathlib import Path

from rowtide import llm, session
from rowtide.llm import __main__ as command
from tests.support.tables import stored_rows

PACKAGE = Path(llm.__file__).parent


def test_readme_example_runs(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "build_session", lambda: spark)
    (example,) = re.findall(
        r"```python\n(.*?)```",
        (PACKAGE / "README.md").read_text(encoding="utf-8"),
        re.DOTALL,
    )
    exec(
        example.replace("/data/corpus", small_dir).replace(
            "/data/sequences", str(tmp_path / "sequences")
        ),
        {},
    )
    assert spark.read.parquet(str(tmp_path / "sequences")).count() > 0


def test_cli_runs(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command, "build_session", lambda _: spark)
    command.main(["report_secrets", small_dir, str(tmp_path / "secrets")])
    assert spark.read.parquet(str(tmp_path / "secrets")).count() == len(
        stored_rows(small_dir, "documents")
    )


def test_other_modules_do_not_import_llm_subpackage():
    other_modules = [
        path for path in PACKAGE.parent.rglob("*.py") if PACKAGE not in path.parents
    ]
    assert [
        path
        for path in other_modules
        if re.search(r"\bllm\b", path.read_text(encoding="utf-8"))
    ] == []
