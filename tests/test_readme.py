import re
from pathlib import Path

from edgewarden.jobs import all_jobs

README = (Path(__file__).parents[1] / "README.md").read_text("utf-8")


def test_every_job_is_listed():
    assert re.findall(r"^- `(\w+)`: ", README, re.MULTILINE) == list(all_jobs())


def test_example_runs(spark, odd_dir):
    namespace = {"spark": spark, "data_dir": odd_dir}
    exec(re.search(r"```python\n(.*?)```", README, re.DOTALL)[1], namespace)
    assert namespace["ranks"].count() == namespace["reached"].vertices.count() > 0
    assert namespace["by_label"].count() > 0
