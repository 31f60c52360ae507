from pathlib import Path

import pytest

from plumewatch.__main__ import main
from plumewatch.model.config import ModelConfig
from plumewatch.settings import Settings
from tests.samples import make_df, line, make_reading


def test_example_settings_match_default_model_config():
    settings = Settings.from_toml(
        str(Path(__file__).parents[1] / "settings.example.toml")
    )
    assert settings.model == ModelConfig() and not settings.starts_at_latest


def test_unknown_setting_raises_error(tmp_path):
    (tmp_path / "settings.toml").write_text('work_folder = "w"\nraw_topic = "t"')
    with pytest.raises(TypeError, match="raw_topic"):
        Settings.from_toml(str(tmp_path / "settings.toml"))


@pytest.mark.parametrize("job", ["score", "load", "run"])
def test_job_is_idempotent(spark, settings, tmp_path, job):
    readings = [make_reading(hour, 0.01) | {"seq": hour} for hour in range(24)]
    make_df(spark, readings, "readings").write.parquet(f"{tmp_path}/history")
    Path(settings.inbox).mkdir()
    Path(settings.inbox, "day.csv").write_text(
        "\n".join(["header", *map(line, readings)])
    )
    (tmp_path / "settings.toml").write_text(f'work_folder = "{settings.work_folder}"')
    argv = [
        job,
        f"{tmp_path}/settings.toml",
        *([f"{tmp_path}/history"] if job == "score" else []),
    ]
    input_files = set(tmp_path.rglob("*.parquet"))
    main(argv)
    files_after_first_run = set(tmp_path.rglob("*.parquet"))
    main(argv)
    assert input_files < files_after_first_run == set(tmp_path.rglob("*.parquet"))
