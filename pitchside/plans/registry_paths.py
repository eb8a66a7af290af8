"""Per-source warehouse folders for jobs that publish tables.

A warehouse keeps players that later runs no longer list, so two different
sources must never share one.  ``source_warehouse`` names a folder under the
session's warehouse root that is specific to the source folder.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import SparkSession

from pitchside.session import warehouse_root


def source_warehouse(spark: SparkSession, root: str) -> str:
    clean = root.rstrip("/")
    tag = re.sub(r"[^A-Za-z0-9_.-]", "_", clean.split("/")[-1]) or "root"
    digest = hashlib.sha1(clean.encode()).hexdigest()[:10]
    return f"{warehouse_root(spark)}/{tag}-{digest}"
