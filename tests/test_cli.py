import pytest
from holdfast.cli import COMMANDS, build_parser, main

pytestmark = pytest.mark.usefixtures("spark")


def test_every_job_is_listed_in_help_and_has_docstring():
    help_text = build_parser().format_help()
    assert all(name in help_text and job.__doc__ for name, job in COMMANDS.items())


@pytest.mark.parametrize(
    ("command", "written"),
    [
        ("data_audit", "baselines"),
        ("data_audit", "data_audit"),
        ("score_requests", "predictions"),
        ("stream_scoring", "answers"),
        ("target_list", "target_list"),
    ],
)
def test_commands_write_to_output_directory(tiny_data, tmp_path, command, written):
    (tmp_path / "notes.txt").write_text("not the job's to replace")
    assert main([command, "--data-dir", tiny_data, "--out-dir", str(tmp_path)]) == 0
    assert main(["result", "--data-dir", str(tmp_path), "--name", written]) == 0
    assert (tmp_path / "notes.txt").exists()


@pytest.mark.parametrize(
    ("arguments", "message"),
    [(["coerce_schema", "--strict"], "do not fit")],
)
def test_strict_mode_fails_job_on_invalid_data(tiny_data, capsys, arguments, message):
    assert main([*arguments, "--data-dir", tiny_data]) == 1
    assert message in capsys.readouterr().err


def test_failed_job_prints_error_and_returns_nonzero_exit_code(tmp_path, capsys):
    assert main(["score_requests", "--data-dir", str(tmp_path)]) == 1
    assert "publish a model first" in capsys.readouterr().err


def test_job_logs_default_output_directory(tiny_data, caplog):
    main(["data_audit", "--data-dir", tiny_data, "--show", "0"])
    (message,) = (
        text for text in caplog.messages if text.startswith("data_audit: writing to ")
    )
    assert (
        main(
            ["result", "--data-dir", message.rpartition(" ")[2], "--name", "data_audit"]
        )
        == 0
    )


def test_missing_settings_error_includes_filename(tiny_data, tmp_path, capsys):
    assert (
        main(
            [
                "base_rate",
                "--data-dir",
                tiny_data,
                "--settings",
                str(tmp_path / "absent.yaml"),
            ]
        )
        == 1
    )
    assert "absent.yaml" in capsys.readouterr().err
