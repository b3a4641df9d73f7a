"""Session defaults, the shared directory for intermediate results, and concurrent actions."""

import atexit
import logging
import shutil
import tempfile
import threading
import uuid
import zipfile
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_log = logging.getLogger(__name__)

Result = TypeVar("Result")

OUTPUT_ROOT_SETTING = "spark.dipscope.outputRoot"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs that repeat their plans exceed the default codegen cache of 100 compiled classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every column expression slows plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_PACKAGE = Path(__file__).parent
_ARCHIVE_NAME = f"{_PACKAGE.name}-{uuid.uuid4().hex[:12]}.zip"
_SHIP_PACKAGE_LOCK = threading.Lock()
_SHIPPED_APP_IDS: set[str] = set()
_SESSION_DEFAULTS_LOCK = threading.RLock()
_SETTING_REF_COUNTS: Counter[tuple[str, str]] = Counter()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("dipscope")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for the settings that the user has left unset.

    Settings are reference-counted: when contexts overlap, as in concurrent jobs, a setting stays
    in effect until the last one exits.
    """
    session_id = spark._jsparkSession.sessionUUID()
    with _SESSION_DEFAULTS_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        acquired_keys = [
            key
            for key in defaults
            if key in unset_keys or _SETTING_REF_COUNTS[session_id, key]
        ]
        _SETTING_REF_COUNTS.update((session_id, key) for key in acquired_keys)
    try:
        yield
    finally:
        with _SESSION_DEFAULTS_LOCK:
            for key in acquired_keys:
                _SETTING_REF_COUNTS[session_id, key] -= 1
                if not _SETTING_REF_COUNTS[session_id, key]:
                    del _SETTING_REF_COUNTS[session_id, key]
                    spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent actions concurrently, since each alone would leave most executors idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    A session on a single machine may leave the setting out and gets a temporary folder that
    lasts as long as the process. On a cluster, leaving it out is an error.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(
            "spark.checkpoint.dir", None
        ) or _local_temp_folder(sc.master)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique path in the shared directory for one job run."""
    return f"{shared_folder(spark)}/{job_name}-{uuid.uuid4().hex[:12]}"


def output_folder(spark: SparkSession, name: str, resume_key: str | None = None) -> str:
    """Resolve and log the output path for a predefined query.

    The path is under ``spark.dipscope.outputRoot``, and is new unless an earlier call passed the
    same ``resume_key``. Without that setting it is a new path in the shared directory.
    """
    if root := spark.conf.get(OUTPUT_ROOT_SETTING, None):
        run_id = (
            uuid.uuid5(uuid.NAMESPACE_URL, str(resume_key))
            if resume_key
            else uuid.uuid4()
        )
        path = f"{root}/{name}-{run_id.hex[:12]}"
    else:
        path = run_folder(spark, name)
    _log.info("%s goes to %s", name, path)
    return path


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the executors' Python workers, once per application.

    A package imported from an archive is skipped, as ``--py-files`` has already distributed it.
    """
    sc = spark.sparkContext
    with _SHIP_PACKAGE_LOCK:
        if sc.applicationId in _SHIPPED_APP_IDS or not _PACKAGE.is_dir():
            return
        archive_path = f"{_process_temp_folder()}/{_ARCHIVE_NAME}"
        with zipfile.ZipFile(archive_path, "w", strict_timestamps=False) as archive:
            for module in _PACKAGE.rglob("*.py"):
                archive.write(module, module.relative_to(_PACKAGE.parent))
        sc.addPyFile(archive_path)
        _SHIPPED_APP_IDS.add(sc.applicationId)


def _local_temp_folder(master: str) -> str:
    if master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _process_temp_folder()


def _process_temp_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="dipscope-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
