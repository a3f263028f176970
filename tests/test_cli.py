import pytest

from edgewarden.cli import main
from edgewarden.jobs import all_jobs
from edgewarden.jobs.loading import vertex_property_map
from edgewarden.sources.versions import read_published


@pytest.mark.parametrize("job", all_jobs())
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([job, "--help"])
    assert exc_info.value.code == 0 and "data_dir" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    [[], ["index_sync_full"], ["index_sync_full", "x", "--parallelism", "many"]],
)
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2


def test_passes_options_to_job_and_saves_result(spark, odd_dir, tmp_path):
    options = ["--tokens", "vis1", "sealed", "--no-as-text", "--save-to", str(tmp_path)]
    main(["vertex_property_map", odd_dir, *options])
    expected = vertex_property_map(
        spark, odd_dir, tokens=["vis1", "sealed"], as_text=False
    )
    assert sorted(read_published(spark, str(tmp_path)).collect()) == sorted(
        expected.collect()
    )


def test_accepts_path_for_table_option_and_prints_result(spark, odd_dir, capsys):
    main(
        [
            "index_sync_by_ids",
            odd_dir,
            "--requests",
            f"{odd_dir}/element_requests.parquet",
        ]
    )
    assert "n_requests" in capsys.readouterr().out
