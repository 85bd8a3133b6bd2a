"""Session-level settings and access to the bronze feeds.

``scratch_root`` gives the shared folder that jobs use to cut lineage and keep
intermediate tables. It is the ``spark.checkpoint.dir`` the cluster names; a
local default is set only when the session has none (as in tests).
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

FEEDS = (
    "store_customer_feed",
    "store_order_feed",
    "product_feed",
    "rate_feed",
    "ip_range_feed",
    "web_log_feed",
    "ecomm_message",
    "movies",
    "ratings",
    "crm_contacts",
)


def scratch_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Only a session on this machine alone may go without one and gets a local folder.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        conf = tempfile.mkdtemp(prefix="silverline-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", conf)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(conf)
    return conf.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of a job."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


@dataclass(frozen=True)
class FolderLayout:
    """A feed delivered as files in ``<root>/<feed>/yyyy/MM/dd/HH/`` folders.

    ``fmt`` and ``ddl`` say how to read the files; ``tag`` names a column taken
    from one more folder level above the delivery folder (a currency code);
    ``options`` are reader options (for instance the CSV ``nullValue`` marker).
    """

    fmt: str
    ddl: str | None = None
    header: bool = False
    tag: str | None = None
    options: tuple[tuple[str, str], ...] = ()


class Bronze:
    """The bronze feeds of one delivery root.

    By default each feed is one Parquet table ``<root>/<feed>.parquet`` with a
    ``batch`` column. Feeds given a ``FolderLayout`` are read from their delivery
    folders instead, with ``batch`` taken from the folder of each file. ``within`` can
    name the only delivery folders that count.
    """

    def __init__(self, spark: SparkSession, root: str,
                 layouts: dict[str, FolderLayout] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.layouts = dict(layouts or {})
        self.within: set[str] | None = None
        #: Feeds that lie elsewhere than under the root, by name.
        self.folders: dict[str, str] = {}

    def path(self, name: str) -> str:
        return self.folders.get(name) or (f"{self.root}/{name}" if name in self.layouts else f"{self.root}/{name}.parquet")

    def table(self, name: str) -> DataFrame:
        if name in self.layouts:
            return self.only(name, self.batches(name))
        rows = self.spark.read.parquet(self.path(name))
        return rows if self.within is None else rows.where(rows["batch"].isin(sorted(self.within)))

    def batches(self, name: str) -> list[str]:
        """The delivery folders a feed has rows in, in order."""
        layout = self.layouts.get(name)
        if layout is None:
            rows = self.table(name).select("batch").distinct().collect()
            return sorted(r[0] for r in rows)
        from silverline.sources.files import list_delivery_folders

        found = list_delivery_folders(self.spark, self.path(name), tag=layout.tag is not None)
        return [b for b in found if self.within is None or b in self.within]

    def only(self, name: str, batches: Sequence[str]) -> DataFrame:
        """The feed's rows of the given delivery folders.

        Folder-laid feeds read only those folders; table feeds filter on ``batch``
        (pushed down to the Parquet scan).
        """
        layout = self.layouts.get(name)
        if layout is None:
            rows = self.spark.read.parquet(self.path(name))
            return rows.where(rows["batch"].isin(list(batches)))
        from silverline.schemas import struct_type
        from silverline.sources.files import read_delivery_folders

        if not batches and layout.ddl:
            columns = [layout.ddl, "batch STRING", *([f"{layout.tag} STRING"] if layout.tag else [])]
            return self.spark.createDataFrame([], struct_type(", ".join(columns)))

        return read_delivery_folders(self.spark, self.path(name), layout.fmt, layout.ddl, layout.header,
                                     layout.tag, dict(layout.options), list(batches))

    def __getattr__(self, name: str) -> DataFrame:
        if name in FEEDS:
            return self.table(name)
        raise AttributeError(name)


