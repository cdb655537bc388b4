"""Apply a Hadoop method to many objects in a single Py4J round trip.

A round trip costs far more than most of these methods, and fetching one file's metadata takes a
dozen calls.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import cache
from typing import Any

from pyspark.sql import SparkSession

HADOOP_PATH_CLASS = "org.apache.hadoop.fs.Path"

_OBJECT = "java.lang.Object"
_STRING = "java.lang.String"
# Random delimiter that will not appear in any path or ETag.
_SEPARATOR = f"<{uuid.uuid4().hex}>"


class JvmBulkCalls:
    """Wraps Java methods as functional interfaces and applies them to Java lists."""

    def __init__(self, gateway: Any):
        self._gateway = gateway
        self.java = cache(lambda class_name: getattr(gateway.jvm, class_name))
        self.method = cache(self._method)
        self._class = cache(lambda class_name: self.java(class_name)._java_lang_class)
        self._joining = self.java("java.util.stream.Collectors").joining(_SEPARATOR)
        self._splitter = self.java("java.util.regex.Pattern").compile(_SEPARATOR)
        self._lookup = self.java("java.lang.invoke.MethodHandles").publicLookup()
        path_constructor = self._class(HADOOP_PATH_CLASS).getConstructor(
            self._classes(_STRING)
        )
        self._to_path = self._function(
            self._lookup.unreflectConstructor(path_constructor)
        )
        add_method = self._class("java.util.List").getMethod(
            "add", self._classes(_OBJECT)
        )
        self._add = self._lookup.unreflect(add_method)
        value_of_method = self._class(_STRING).getMethod(
            "valueOf", self._classes(_OBJECT)
        )
        self._to_text = self._function(self._lookup.unreflect(value_of_method))

    def on_store(self, filesystem: Any, method_name: str) -> Any:
        """Wrap a ``filesystem`` method that takes a ``Path`` as a Java ``Function``."""
        method = self._class("org.apache.hadoop.fs.FileSystem").getMethod(
            method_name, self._classes(HADOOP_PATH_CLASS)
        )
        return self._function(self._lookup.unreflect(method).bindTo(filesystem))

    def adding_to(self, java_list: Any) -> Any:
        """Return a ``Consumer`` that appends to a list, preserving partial results on failure."""
        return self._function(self._add.bindTo(java_list), "Consumer")

    def paths(self, uris: Sequence[str], *functions: Any) -> Any:
        """Convert one or more URIs to Hadoop paths, apply ``functions`` and return a Java list."""
        uri_stream = self._splitter.splitAsStream(_SEPARATOR.join(uris))
        return _map_java_stream(uri_stream, self._to_path, *functions).toList()

    def texts(self, java_list: Any, *functions: Any) -> list[str]:
        """Map ``functions`` over a non-empty Java list and return the results as Python strings."""
        string_stream = _map_java_stream(java_list.stream(), *functions, self._to_text)
        return string_stream.collect(self._joining).split(_SEPARATOR)

    def _method(
        self, class_name: str, method_name: str, interface: str = "Function"
    ) -> Any:
        """Wrap a no-argument instance method as a Java ``Function`` or ``Predicate``."""
        method = self._class(class_name).getMethod(method_name, self._classes())
        return self._function(self._lookup.unreflect(method), interface)

    def _function(self, handle: Any, interface: str = "Function") -> Any:
        proxies = self.java("java.lang.invoke.MethodHandleProxies")
        return proxies.asInterfaceInstance(
            self._class(f"java.util.function.{interface}"), handle
        )

    def _classes(self, *class_names: str) -> Any:
        classes = self._gateway.new_array(
            self.java("java.lang.Class"), len(class_names)
        )
        for index, class_name in enumerate(class_names):
            classes[index] = self._class(class_name)
        return classes


def _map_java_stream(stream: Any, *functions: Any) -> Any:
    """Map ``functions`` over a Java stream. Each element is fully processed before the next."""
    for function in functions:
        stream = stream.map(function)
    return stream


_cached_bulk_calls = cache(JvmBulkCalls)


def get_bulk_calls(spark: SparkSession) -> JvmBulkCalls:
    """Return the cached ``JvmBulkCalls`` instance for the session's JVM gateway."""
    return _cached_bulk_calls(spark.sparkContext._gateway)
