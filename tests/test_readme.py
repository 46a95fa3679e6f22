import re
from pathlib import Path


def test_readme_examples_run(spark, data, tmp_path):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    examples = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    assert examples
    for example in examples:
        exec(example, {"spark": spark, "data_dir": data.path, "output": str(tmp_path)})
