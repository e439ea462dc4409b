"""Check that the examples in the package README run unmodified."""

import re
from importlib import resources


def test_readme_examples_run(spark, small_data_dir, tmp_path):
    readme = (resources.files("siftwell.llm") / "README.md").read_text(encoding="utf-8")
    namespace = {"spark": spark, "data_dir": small_data_dir, "out_dir": str(tmp_path)}
    exec("\n".join(re.findall(r"```python\n(.*?)```", readme, re.DOTALL)), namespace)
    assert (
        namespace["scores"].count()
        == namespace["docs"].count()
        > namespace["clean"].count()
    )
    assert len(list(tmp_path.glob("shards/shard=*"))) == 4
