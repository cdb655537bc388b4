"""File system operations that Spark's readers and writers don't provide.

All calls use Hadoop with the session's configuration and credentials, so they work on any store the
session can read. They only handle metadata such as names and sizes, never file content.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from functools import cache
from itertools import chain, compress, groupby
from typing import Any, NamedTuple, TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException
from pyspark.sql import SparkSession

from cardsift.sources.bulk_calls import HADOOP_PATH_CLASS, get_bulk_calls

T = TypeVar("T")

# Storage requests have high latency but are independent, so run this many concurrently.
_PARALLEL_REQUESTS = 16
_ENTRIES_PER_PAGE = 1_000
_PATHS_PER_JVM_CALL = 250
# Lower than the path batch size because each open listing buffers a page of results from the store.
_FOLDERS_PER_JVM_CALL = 50
_FILE_STATUS_CLASS = "org.apache.hadoop.fs.FileStatus"
_ETAG_SOURCE_CLASS = "org.apache.hadoop.fs.EtagSource"
_REMOTE_ITERATOR_CLASS = "org.apache.hadoop.fs.RemoteIterator"
_SCHEME_AND_HOST = re.compile(r"([^:/]+:)?(//[^/]*)?")
# Matches ETags that hash a file's content or its multipart upload parts. Other ETags are only
# per-file version numbers and may collide across files.
_CONTENT_ETAG = re.compile(r"[0-9a-f]{32}(-[0-9]+)?")


class ListingEntry(NamedTuple):
    """A file or folder in a directory listing."""

    uri: str
    is_folder: bool
    size_bytes: int
    modified_millis: int
    etag: str | None


class FileState(NamedTuple):
    """A file's current state in storage. A missing file has neither ``version`` nor ``error``."""

    uri: str
    size_bytes: int | None = None
    version: str | None = None
    etag: str | None = None
    error: str | None = None
    opens: bool = False


def make_path_resolver(spark: SparkSession) -> Callable[[str], tuple[Any, Any]]:
    """Return a reusable ``resolve_path`` that loads the session's Hadoop configuration only once."""
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()

    def resolve(path: str) -> tuple[Any, Any]:
        hadoop_path = path_class(path)
        filesystem = hadoop_path.getFileSystem(hadoop_conf)
        return filesystem, filesystem.makeQualified(hadoop_path)

    return resolve


def resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop file system and fully qualified path for ``path``."""
    return make_path_resolver(spark)(path)


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in path)


def last_match(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the lexicographically last path under ``folder`` matching a glob pattern, or None."""
    filesystem, glob_path = resolve_path(spark, f"{escape_glob(folder)}/{pattern}")
    matches = filesystem.globStatus(glob_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def map_parallel(request: Callable[[Any], T], items: Iterable[Any]) -> list[T]:
    """Run a storage request for each item concurrently and return the results in input order."""
    with ThreadPoolExecutor(_PARALLEL_REQUESTS) as pool:
        return list(pool.map(request, items))


@contextmanager
def translate_hadoop_errors() -> Iterator[None]:
    """Re-raise Hadoop exceptions from the block as ``OSError`` or ``FileNotFoundError``."""
    try:
        yield
    except Py4JJavaError as error:
        message = error.java_exception.toString()
        # Bulk calls wrap the underlying exception, so unwrap it.
        if message.startswith("java.lang.reflect.UndeclaredThrowableException"):
            message = error.java_exception.getCause().toString()
        is_missing = message.startswith("java.io.FileNotFoundException")
        raise (FileNotFoundError if is_missing else OSError)(message) from None
    except IllegalArgumentException as error:
        raise OSError(str(error)) from None


def make_exists_check(spark: SparkSession) -> Callable[[str], bool]:
    """Return a reusable function that checks whether a path exists without listing any folder."""
    resolve = make_path_resolver(spark)

    def exists(path: str) -> bool:
        filesystem, hadoop_path = resolve(path)
        return filesystem.exists(hadoop_path)

    return exists


class _BulkStorageClient:
    """Runs requests on batches of paths from the same store, with few JVM round trips per batch."""

    def __init__(self, spark: SparkSession):
        self.calls = calls = get_bulk_calls(spark)
        resolve = make_path_resolver(spark)
        self._request = cache(
            lambda store_uri, name: calls.on_store(resolve(f"{store_uri}/")[0], name)
        )
        self._tagged = calls.java(_ETAG_SOURCE_CLASS)._java_lang_class

    def ask(self, uris: list[str], method_name: str, *chained_calls: Any) -> Any:
        """Call a file system method per URI and return a Java list. Raise ``OSError`` if any fails."""
        requests = (
            self._request(_get_store_uri(uris[0]), name)
            for name in ("makeQualified", method_name)
        )
        with translate_hadoop_errors():
            return self.calls.paths(uris, *requests, *chained_calls)

    def entries(self, statuses: Any) -> list[ListingEntry]:
        """Convert a Java list of ``FileStatus`` objects to listing entries."""
        if statuses.isEmpty():
            return []
        getters = ("getPath", "isDirectory", "getLen", "getModificationTime")
        fields = [
            self.calls.texts(statuses, self.calls.method(_FILE_STATUS_CLASS, name))
            for name in getters
        ]
        return [
            ListingEntry(uri, is_folder == "true", int(size), int(modified), etag)
            for uri, is_folder, size, modified, etag in zip(
                *fields, self._etags(statuses)
            )
        ]

    def _etags(self, statuses: Any) -> list[str | None]:
        """Return the unquoted content ETag of each status, or None if the store provides none."""
        class_names = self.calls.texts(
            statuses, self.calls.method("java.lang.Object", "getClass")
        )
        supports_etag = {
            name: self._tagged.isInstance(statuses.get(class_names.index(name)))
            for name in set(class_names)
        }
        if all(supports_etag.values()):
            etags = self.calls.texts(
                statuses, self.calls.method(_ETAG_SOURCE_CLASS, "getEtag")
            )
        else:
            etags = [
                supports_etag[name] and statuses.get(i).getEtag()
                for i, name in enumerate(class_names)
            ]
        unquoted_etags = ((etag or "").strip('"') for etag in etags)
        return [
            etag if _CONTENT_ETAG.fullmatch(etag) else None for etag in unquoted_etags
        ]


def _get_store_uri(uri: str) -> str:
    return _SCHEME_AND_HOST.match(uri).group()


def _map_path_batches(
    request: Callable[[list[str]], list[T]], uris: Iterable[str]
) -> list[T]:
    """Run ``map_parallel`` over batches of paths from the same store and flatten the results."""
    batches = []
    for _, same_store_uris in groupby(uris, _get_store_uri):
        batches += _pieces(list(same_store_uris), _PATHS_PER_JVM_CALL)
    return list(chain.from_iterable(map_parallel(request, batches)))


def _pieces(items: list[T], size: int) -> list[list[T]]:
    return [items[start : start + size] for start in range(0, len(items), size)]


def _bisect_on_failure(
    request: Callable[[list[str]], list[T]], on_error: Callable[[str, OSError], list[T]]
) -> Callable[[list[str]], list[T]]:
    """Wrap a batch request so that it recursively bisects a failed batch to isolate the bad paths."""

    def run_batch(uris: list[str]) -> list[T]:
        try:
            return request(uris)
        except OSError as error:
            if len(uris) == 1:
                return on_error(uris[0], error)
        return run_batch(uris[: len(uris) // 2]) + run_batch(uris[len(uris) // 2 :])

    return run_batch


def filter_existing_paths(spark: SparkSession, paths: list[str]) -> list[str]:
    """Return only the paths that exist."""
    if len(paths) <= _PARALLEL_REQUESTS:
        return list(compress(paths, map_parallel(make_exists_check(spark), paths)))
    client = _BulkStorageClient(spark)
    results = _map_path_batches(
        lambda batch: client.calls.texts(client.ask(batch, "exists")), paths
    )
    return [
        path for path, result in zip(paths, results, strict=True) if result == "true"
    ]


def encode_uris(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Encode each path as a URI matching Spark's ``_metadata.file_path`` format."""
    client = _BulkStorageClient(spark)
    to_uri = client.calls.method(HADOOP_PATH_CLASS, "toUri")

    def encode_batch(batch: list[str]) -> list[str]:
        return client.calls.texts(client.ask(batch, "makeQualified", to_uri))

    return [
        uri.replace(":///", ":/", 1) for uri in _map_path_batches(encode_batch, paths)
    ]


def file_states(spark: SparkSession, uris: Iterable[str]) -> list[FileState]:
    """Fetch each file's status and try to open it, so unreadable files can be kept out of scans."""
    client = _BulkStorageClient(spark)
    close = client.calls.method("java.io.Closeable", "close")

    def fetch_states(batch: list[str]) -> list[FileState]:
        entries = client.entries(client.ask(batch, "getFileStatus"))
        return [
            FileState(
                uri,
                e.size_bytes,
                e.etag or f"{e.size_bytes}:{e.modified_millis}",
                e.etag,
            )
            for uri, e in zip(batch, entries, strict=True)
        ]

    def handle_status_error(uri: str, error: OSError) -> list[FileState]:
        if not isinstance(error, FileNotFoundError):
            return [FileState(uri, error=str(error))]
        is_symlink = uri.startswith("file:") and os.path.islink(
            uri.removeprefix("file:")
        )
        return [
            FileState(
                uri, error="It is a link that leads nowhere." if is_symlink else None
            )
        ]

    def check_readable(batch: list[str]) -> list[str]:
        client.ask(batch, "open", close)
        return batch

    states = _map_path_batches(
        _bisect_on_failure(fetch_states, handle_status_error), sorted(uris)
    )
    existing_uris = [state.uri for state in states if state.version]
    readable_uris = set(
        _map_path_batches(
            _bisect_on_failure(check_readable, lambda *_: []), existing_uris
        )
    )
    return [state._replace(opens=state.uri in readable_uris) for state in states]


def walk(spark: SparkSession, folder: str) -> Iterator[ListingEntry]:
    """Recursively yield every file in a folder, including hidden and empty files that Spark skips.

    Listings are concurrent and paginated, so no folder is ever loaded into memory in full. A
    subfolder deleted during the walk is skipped, but a missing ``folder`` raises an error.
    """
    client = _BulkStorageClient(spark)
    calls = client.calls
    has_next = calls.method(_REMOTE_ITERATOR_CLASS, "hasNext", "Predicate")
    get_next = calls.method(_REMOTE_ITERATOR_CLASS, "next")
    n_copies = calls.java("java.util.Collections").nCopies
    to_stream = calls.method("java.util.Collection", "stream")

    def handle_listing_error(uri: str, error: OSError) -> list:
        if uri == folder or not isinstance(error, FileNotFoundError):
            raise error
        return []

    def open_iterators(uris: list[str]) -> list[Any]:
        return [client.ask(uris, "listStatusIterator")]

    def iter_pages(uris: list[str]) -> Iterator[list[ListingEntry]]:
        """Yield pages of entries, filled round-robin from the folders' listing iterators."""
        for iterators in _bisect_on_failure(open_iterators, handle_listing_error)(uris):
            while num_iterators := iterators.size():
                page = calls.java("java.util.ArrayList")()
                round_robin = (
                    n_copies(max(_ENTRIES_PER_PAGE // num_iterators, 1), iterators)
                    .stream()
                    .flatMap(to_stream)
                )
                try:
                    with translate_hadoop_errors():
                        round_robin.filter(has_next).map(get_next).forEachOrdered(
                            calls.adding_to(page)
                        )
                        iterators = iterators.stream().filter(has_next).toList()
                except FileNotFoundError as error:
                    handle_listing_error(uris[0], error)
                    iterators = calls.java("java.util.ArrayList")(
                        list(filter(_has_next, iterators))
                    )
                yield client.entries(page)

    pending_listings = [iter_pages([folder])]
    with ThreadPoolExecutor(_PARALLEL_REQUESTS) as pool:
        while pending_listings:
            listings = pending_listings[-_PARALLEL_REQUESTS:]
            del pending_listings[-_PARALLEL_REQUESTS:]
            pages = pool.map(lambda listing: next(listing, None), listings)
            for listing, page in zip(listings, pages, strict=True):
                if page is not None:
                    subfolders = [entry.uri for entry in page if entry.is_folder]
                    pending_listings += [
                        listing,
                        *map(iter_pages, _pieces(subfolders, _FOLDERS_PER_JVM_CALL)),
                    ]
                    yield from (entry for entry in page if not entry.is_folder)


def _has_next(iterator: Any) -> bool:
    """Return whether a listing iterator has more entries, or False if its folder was deleted."""
    with suppress(FileNotFoundError), translate_hadoop_errors():
        return iterator.hasNext()
    return False
