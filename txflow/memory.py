"""Limit driver JVM memory growth in jobs with many steps.

Query planning and compilation mostly allocate short-lived objects, but the JVM retains the heap
and native memory they used. Over hundreds of steps, this can exceed a small container's limit.
"""

from __future__ import annotations

from weakref import WeakKeyDictionary

from py4j.protocol import Py4JJavaError
from pyspark import SparkContext

# A full GC pauses the JVM, so only trigger one after the heap has grown by this factor.
_HEAP_GROWTH = 1.1

_collected_heap_bytes: WeakKeyDictionary[SparkContext, int] = WeakKeyDictionary()


def release_unused(context: SparkContext) -> None:
    """Release unused driver memory to the operating system.

    Does nothing in local mode, where tasks share the JVM and would immediately reallocate it.
    """
    if _runs_tasks(context):
        return
    runtime = getattr(context._jvm, "java.lang.Runtime").getRuntime()
    if runtime.totalMemory() > _HEAP_GROWTH * _collected_heap_bytes.get(context, 0):
        runtime.gc()
        _collected_heap_bytes[context] = runtime.totalMemory()
    _trim_native_heap(context)


def _runs_tasks(context: SparkContext) -> bool:
    return context.master.partition("[")[0] == "local"


def _trim_native_heap(context: SparkContext) -> str | None:
    """Run ``jcmd System.trim_native_heap`` and return its output, or None if unsupported."""
    jvm = context._jvm
    mbean_server = getattr(
        jvm, "java.lang.management.ManagementFactory"
    ).getPlatformMBeanServer()
    name = getattr(jvm, "javax.management.ObjectName")(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments = context._gateway.new_array(getattr(jvm, "java.lang.Object"), 4)
    arguments[0], arguments[1] = name, "systemTrimNativeHeap"
    # Py4J cannot access the MBean server's implementation class, so invoke it via the interface.
    interface = getattr(jvm, "java.lang.Class").forName("javax.management.MBeanServer")
    invoke = next(
        method for method in interface.getMethods() if method.getName() == "invoke"
    )
    try:
        return invoke.invoke(mbean_server, arguments)
    except Py4JJavaError:
        return None
