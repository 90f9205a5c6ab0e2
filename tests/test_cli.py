"""Tests for the CLI and settings validation."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from sharesift import cli
from sharesift.session import get_shared_dir
from sharesift.settings import ScreenConfig, Settings, SiteConfig


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *args: spark)


def test_job_loads_settings_from_file(spark, small_dir, tmp_path):
    settings_path = tmp_path / "settings.toml"
    output = str(tmp_path / "result")
    settings_path.write_text("[screen]\nsize = 3\n")
    cli.main(
        [
            "value_quality_screen",
            "--data",
            small_dir,
            f"--settings={settings_path}",
            "--output",
            output,
        ]
    )
    assert spark.read.parquet(output).count() == 3


def test_help_includes_job_descriptions(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert "Rank all companies on earnings yield" in capsys.readouterr().out


@pytest.mark.parametrize(
    "make",
    [
        lambda: ScreenConfig(size=0),
        lambda: ScreenConfig(scoring="sum"),
        lambda: ScreenConfig(on_zero="skip"),
        lambda: ScreenConfig(analyst_weights=(1, 2)),
        lambda: SiteConfig(company_url="https://market.example/company/"),
    ],
)
def test_rejects_invalid_settings(make):
    with pytest.raises(ValueError):
        make()


def test_rejects_unknown_settings_key(tmp_path):
    (tmp_path / "settings.toml").write_text("[screen]\nsise = 3\n")
    with pytest.raises(TypeError, match="sise"):
        Settings.from_toml(tmp_path / "settings.toml")


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
