import re
from pathlib import Path

import densefit.llm


def test_readme_example_runs(spark, data, tmp_path):
    readme = (
        Path(densefit.llm.__file__).with_name("README.md").read_text(encoding="utf-8")
    )
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    exec(example, {"spark": spark, "data_dir": data.path, "output": f"{tmp_path}/ids"})
    assert spark.read.parquet(f"{tmp_path}/ids").count() > 0
