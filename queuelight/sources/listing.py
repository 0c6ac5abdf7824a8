"""List the files under a folder directly through the Hadoop file system API.

Spark's own listing skips empty files and names that start with ``_`` or ``.``. A manifest includes
every file, so a job can account for all of them and detect new ones without opening any.
Listings are paginated, so Python holds only one page at a time.
"""

import re
import uuid
from collections.abc import Callable, Iterator
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from queuelight import files
from queuelight.workspace import stage_batches

PAGE_FILES = 10_000

# Builds a DataFrame from a reader, the paths to load, and an expression for each row's ``file_path``.
Scan = Callable[[DataFrameReader, list[str], Column], DataFrame]

_MANIFEST_SCHEMA = "file_path string, length bigint, modified bigint"
_SCHEME_AND_HOST_PATTERN = "^[^/]*(//[^/]*)?"
# Hadoop cannot build the checksum path for a local file name containing a colon, and exports have no checksums anyway.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}
_VIEWFS_OPTIONS = {
    "fs.viewfs.mount.links.as.symlinks": False,
    "fs.viewfs.enable.inner.cache": False,
}
# Cap the mount table size, since it is serialized with every task that lists or reads one of its files.
_MOUNTS_PER_VIEW = 1000


def list_files(
    spark: SparkSession, folder: str, page_files: int = PAGE_FILES
) -> DataFrame:
    """Return a staged manifest of each file's relative ``file_path``, ``length`` and ``modified`` in epoch millis."""
    pages = (
        spark.createDataFrame(page)
        for page in _iter_listing_pages(spark, folder, page_files)
        if page.num_rows
    )
    return stage_batches(spark, _MANIFEST_SCHEMA, (page.coalesce(1) for page in pages))


def paginate_paths(
    manifest: DataFrame, page_files: int = PAGE_FILES
) -> Iterator[list[str]]:
    """Yield a manifest's ``file_path`` values one page at a time."""
    paths = (path for (path,) in manifest.select("file_path").toLocalIterator())
    while page := list(islice(paths, page_files)):
        yield page


def scanned_path(spark: SparkSession, folder: str) -> Column:
    """Return each scanned row's ``file_path`` relative to the folder. Filtering on it prunes files from the scan."""
    root = re.sub(
        _SCHEME_AND_HOST_PATTERN, "", files.qualify_path(spark, folder)
    ).rstrip("/")
    encoded_path = F.regexp_replace("_metadata.file_path", _SCHEME_AND_HOST_PATTERN, "")
    # Escape "+" first: it is literal in a URI path, but url_decode treats it as a form-encoded space.
    return F.substr(
        F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B"))),
        F.lit(len(root) + 2),
    )


def scan_files(
    manifest: DataFrame,
    folder: str,
    predicate: Column,
    scan: Scan,
    page_files: int = PAGE_FILES,
) -> DataFrame:
    """Scan the manifest's files that match ``predicate`` on ``file_path`` and ``length``, including hidden files.

    Spark skips hidden files even when given their paths explicitly. They are mounted under aliases
    in a ViewFs mount table, so executors can read them in place like any other file.
    """
    spark = manifest.sparkSession
    root = files.qualify_path(manifest.sparkSession, folder)
    is_hidden = F.col("file_path").rlike("(^|/)[_.]")

    def scan_via_viewfs(page: list[str]) -> DataFrame:
        mount_table = f"files-{uuid.uuid4().hex}"
        targets = {
            path.encode().hex(): quote(f"{root}/{path}", safe="/:@") for path in page
        }
        links = {
            f"fs.viewfs.mounttable.{mount_table}.link./{name}": target
            for name, target in targets.items()
        }
        reader = spark.read.options(**_NO_CHECKSUM_OPTIONS, **_VIEWFS_OPTIONS, **links)
        file_path = F.unhex("_metadata.file_name").cast("string")
        return scan(
            reader, [f"viewfs://{mount_table}/{name}" for name in targets], file_path
        )

    reader = spark.read.options(**_NO_CHECKSUM_OPTIONS, recursiveFileLookup=True)
    glob_escaped_root = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", root)
    visible = scan(reader, [glob_escaped_root], scanned_path(spark, folder)).filter(
        predicate & ~is_hidden
    )
    hidden = map(
        scan_via_viewfs,
        paginate_paths(
            manifest.filter(predicate & is_hidden), min(page_files, _MOUNTS_PER_VIEW)
        ),
    )
    return visible.union(stage_batches(spark, visible.schema, hidden))


def _iter_listing_pages(
    spark: SparkSession, folder: str, page_files: int
) -> Iterator[pa.Table]:
    """Yield a recursive listing in pages. Small folders share a page; large listings stay in the JVM while paged."""
    root = files.qualify_path(spark, folder).rstrip("/")
    pending_dirs = [root]
    iterators = spark._jvm.org.apache.hadoop.util.functional.RemoteIterators
    readers = [
        _status_field_reader(spark, getter)
        for getter in ("isDirectory", "getPath", "getLen", "getModificationTime")
    ]
    while pending_dirs:
        listing = spark._jvm.java.util.ArrayList()
        while pending_dirs and len(listing) < page_files:
            fs, hadoop_path = files.resolve_hadoop_path(spark, pending_dirs.pop())
            listing.addAll(iterators.toList(fs.listStatusIterator(hadoop_path)))
        for start in range(0, len(listing), page_files):
            statuses = listing.subList(start, min(start + page_files, len(listing)))
            is_directory, uri, length, modified = (
                read_field(statuses) for read_field in readers
            )
            pending_dirs += uri.filter(pc.equal(is_directory, "true")).to_pylist()
            columns = [
                pc.utf8_slice_codeunits(uri, len(root) + 1),
                length.cast("int64"),
                modified.cast("int64"),
            ]
            yield pa.table(columns, ["file_path", "length", "modified"]).filter(
                pc.equal(is_directory, "false")
            )


def _status_field_reader(
    spark: SparkSession, getter: str
) -> Callable[[object], pa.Array]:
    """Return a function that reads one field, as strings, from a JVM list of ``FileStatus`` objects.

    The loop runs in the JVM because one Py4J call per file is too slow.
    """
    java = spark._jvm.java
    hadoop = spark._jvm.org.apache.hadoop
    method = hadoop.fs.FileStatus._java_lang_class.getMethod(getter, None)
    handle = java.lang.invoke.MethodHandles.publicLookup().unreflect(method)
    operator = java.util.function.UnaryOperator._java_lang_class
    getter_proxy = java.lang.invoke.MethodHandleProxies.asInterfaceInstance(
        operator, handle
    )

    def read_field(statuses: object) -> pa.Array:
        values = java.util.ArrayList(statuses)
        values.replaceAll(getter_proxy)
        return pa.array(hadoop.util.StringUtils.join("\0", values).split("\0"))

    return read_field
