import pytest

from starsift import cli
from starsift.jobs import JOBS
from tests.support import read_table_records


@pytest.fixture(autouse=True)
def own_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "_session", lambda *_: spark)


def test_help_lists_and_describes_every_job(capsys):
    for args in [[], *[[job] for job in JOBS]]:
        with pytest.raises(SystemExit, match="0"):
            cli.main([*args, "--help"])
        stdout = capsys.readouterr().out
        assert all(job in stdout for job in args or JOBS)


def test_accepts_job_specific_options_and_saves_result(odd_shop, tmp_path, capsys):
    options = [
        "--fraction",
        "1",
        "--output",
        str(tmp_path),
        "--save",
        str(tmp_path),
        "--show",
        "2",
    ]
    cli.main(["sample_reviews", odd_shop, *options])
    input_count = len(read_table_records(odd_shop, "raw_reviews"))
    assert len(read_table_records(tmp_path, "raw_reviews")) == input_count
    assert len(read_table_records(tmp_path, "sample_reviews")) == input_count
    assert "reviewer_id" in capsys.readouterr().out


def test_streaming_job_accepts_format_and_reader_options(tmp_path, capsys):
    (tmp_path / "raw_reviews.json").mkdir()
    (tmp_path / "raw_reviews.json" / "monday").write_text(
        '{reviewer_id: "kim", vote: "1,234"}'
    )
    options = ["--format", "json", "--option", "allowUnquotedFieldNames=true"]
    cli.main(["stream_top_users", str(tmp_path), *options, "--files-per-batch", "1"])
    assert "1234" in capsys.readouterr().out
