"""Release freed memory to the operating system.

Allocators retain freed memory, so a long-running process would otherwise hold on to the peak allocation of every
step. Retained memory counts against the container's limit just like memory in use.
"""

import ctypes
import sys
from contextlib import suppress

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_TRIM_COMMAND = "systemTrimNativeHeap"


def release_process_memory() -> None:
    """Release unused memory retained by Arrow and the C allocator in this Python process."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def release_session_memory(spark: SparkSession) -> None:
    """Release unused memory in this process and trim the native heap of the session's JVM.

    The JVM uses native memory briefly while compiling code for many different query plans, and heap limits do not
    apply to it. The JVM trim is a no-op if the diagnostic command is not supported.
    """
    release_process_memory()
    java, javax = spark._jvm.java, spark._jvm.javax
    mbean_name = javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments = java.util.ArrayList([mbean_name, _TRIM_COMMAND, None, None]).toArray()
    # The MBean server's implementation class is inaccessible, so call it by reflection through its interface.
    methods = java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    with suppress(Py4JJavaError):
        invoke_method.invoke(
            java.lang.management.ManagementFactory.getPlatformMBeanServer(), arguments
        )
