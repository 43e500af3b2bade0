"""Scan checked-out repositories for CI workflow files.

Files live in ``<root>/<owner>/<name>/.github/workflows/``. Spark's own file
index passes over names that start with an underscore and over empty files, both
of which occur among workflows, so tasks list and read the folders themselves.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.functions.columns import is_yaml_name

WORKFLOW_FOLDER = ".github/workflows"


def _subfolders(batches):
    """The folders directly within each given one."""
    import pandas as pd
    from pyarrow import fs
    for batch in batches:
        found = []
        for path in batch["path"]:
            store, at = fs.FileSystem.from_uri(path)
            scheme = path[:len(path) - len(at)] if path.endswith(at) else ""
            found += [scheme + f.path for f in store.get_file_info(fs.FileSelector(at))
                      if f.type == fs.FileType.Directory]
        yield pd.DataFrame({"path": pd.Series(found, dtype=str)})


def _workflow_texts(batches):
    """Repository, name and text of every file in each repository's workflow folder."""
    import pandas as pd
    from pyarrow import fs
    for batch in batches:
        for path in batch["path"]:
            store, at = fs.FileSystem.from_uri(f"{path}/{WORKFLOW_FOLDER}")
            files = [f for f in store.get_file_info(fs.FileSelector(at, allow_not_found=True))
                     if f.type == fs.FileType.File and f.base_name.endswith((".yml", ".yaml"))]
            texts = []
            for file in files:
                with store.open_input_stream(file.path, compression=None) as stream:
                    texts.append(stream.read().decode("utf-8", "replace"))
            yield pd.DataFrame({"repository": "/".join(path.rstrip("/").split("/")[-2:]),
                                "filename": [f.base_name for f in files], "content": texts}, dtype=str)


cloudpickle.register_pickle_by_value(sys.modules[__name__])


def scan_workflow_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per workflow file: repository ('<owner>/<name>'), filename and exact text.

    ``root`` is an absolute path or a URI that Arrow's file systems know (local,
    HDFS or object store). Owners and repositories are dealt out over the
    cluster before their folders are listed, so the driver lists nothing.
    """
    cores = spark.sparkContext.defaultParallelism
    owners = spark.createDataFrame([(root.rstrip("/"),)], "path string").mapInPandas(_subfolders, "path string")
    repositories = owners.repartition(cores).mapInPandas(_subfolders, "path string").repartition(cores)
    return repositories.mapInPandas(_workflow_texts, "repository string, filename string, content string").where(
        is_yaml_name(F.col("filename")))
