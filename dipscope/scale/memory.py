"""Release unused native memory between the steps of a long-running job."""

import ctypes
import gc
import logging
import sys

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

_log = logging.getLogger(__name__)


def release_freed_memory(spark: SparkSession) -> None:
    """Release freed off-heap memory in this process and its JVM to the operating system.

    Allocators retain freed pages; libc keeps them in arenas, each shared by a few threads. Memory
    used to compile one step's plans or fit its model would otherwise add to every later step's
    peak usage. Memory in use is unaffected, and trimming is skipped on unsupported platforms.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))
    try:
        _log.debug("%s", _trim_jvm(spark))
    except Py4JError as error:
        _log.debug("this JVM keeps its freed memory: %s", error)


def _trim_jvm(spark: SparkSession) -> str:
    """Run the in-process equivalent of ``jcmd System.trim_native_heap`` via JMX."""
    jvm = spark._jvm
    mbean_server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    args = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 4)
    args[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    args[1] = "systemTrimNativeHeap"
    # Use reflection: Py4J resolves methods on the concrete class, but only the interface is public.
    methods = jvm.java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    return next(method for method in methods if method.getName() == "invoke").invoke(
        mbean_server, args
    )
