"""Tests for landing folders on a file system that exposes ETags, as object stores do."""

from __future__ import annotations

import hashlib

import pytest

from cardsift.plans.gate import gate_uploads
from cardsift.plans.landing import load_pending
from cardsift.schemas import LANDING_FILES
from cardsift.sources.landing_folder import LandingFolder
from tests.building import (
    make_csv_content,
    make_csv_line,
    write_landing_file,
    make_df,
    sha256,
    make_upload,
    values,
)

# A fake Hadoop file system, backed by local files, that records which files are opened. The ETag
# is the content MD5, except for names starting with "v", which share a fixed version number.
STORE_JAVA_SOURCE = r"""
import java.io.IOException;
import java.net.URI;
import org.apache.commons.codec.digest.DigestUtils;
import org.apache.hadoop.fs.*;

public class Store extends RawLocalFileSystem {
    private final java.util.Set opened = new java.util.concurrent.ConcurrentSkipListSet();

    public static class Tagged extends FileStatus implements EtagSource {
        private final String etag;

        public Tagged(FileStatus file, String etag) {
            super(file.getLen(), false, 1, 1L << 25, file.getModificationTime(), file.getPath());
            this.etag = etag;
        }

        public String getEtag() { return etag; }
    }

    public java.util.Set opened() { return opened; }
    public String getScheme() { return "tagged"; }
    public URI getUri() { return URI.create("tagged://bucket"); }

    public FileStatus getFileStatus(Path path) throws IOException {
        FileStatus status = super.getFileStatus(path);
        if (status.isDirectory()) return status;
        if (path.getName().startsWith("v")) return new Tagged(status, "0x1");
        byte[] content = java.nio.file.Files.readAllBytes(pathToFile(path).toPath());
        return new Tagged(status, "\"" + DigestUtils.md5Hex(content) + "\"");
    }

    public FSDataInputStream open(Path path, int bufferSize) throws IOException {
        opened.add(path.getName());
        return super.open(path, bufferSize);
    }
}
"""
ONE, TWO, THREE = (make_csv_content(make_csv_line(time, 5)) for time in (1, 2, 3))


@pytest.fixture(scope="session")
def store(spark):
    """Compile the fake file system with Janino and add it to Hadoop's cache for Spark readers."""
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    hadoop = spark._jvm.org.apache.hadoop
    compiler.cook(STORE_JAVA_SOURCE)
    hadoop_conf = hadoop.conf.Configuration()
    hadoop_conf.setClassLoader(compiler.getClassLoader())
    hadoop_conf.set("fs.tagged.impl", "Store")
    return hadoop.fs.Path("tagged://bucket/").getFileSystem(hadoop_conf)


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def folder(spark, store, landing):
    return LandingFolder(spark, f"tagged://bucket{landing}")


def md5(content):
    return hashlib.md5(content.encode()).hexdigest()


def test_duplicate_of_loaded_file_is_detected_without_opening_it(
    store, landing, folder, warehouse
):
    write_landing_file(landing, "first.csv", ONE)
    load_pending(folder, warehouse)
    store.opened().clear()
    for name, content in {"first": ONE, "copy": ONE, "v2": TWO, "v3": THREE}.items():
        write_landing_file(landing, f"{name}.csv", content, hours=1)
    load_pending(folder, warehouse)
    duplicates_df = warehouse.file_audit.read().where("status = 'DUPLICATE_CONTENT'")
    assert values(
        duplicates_df, "source_file_name", "source_etag", "content_sha256"
    ) == [("copy.csv", md5(ONE), sha256(ONE))]
    assert set(store.opened().toArray()) == {"v2.csv", "v3.csv"}
    assert values(warehouse.bronze.read(), "time") == [1, 2, 3]


def test_overwrite_with_same_size_and_mtime_loads_only_new_version(
    landing, folder, warehouse
):
    write_landing_file(landing, "a.csv", ONE)
    gate_uploads(folder, warehouse)
    write_landing_file(landing, "a.csv", TWO)
    load_pending(folder, warehouse)
    committed_loads = values(
        warehouse.bronze.committed(), "source_etag", "content_sha256"
    )
    assert committed_loads == [(md5(TWO), sha256(TWO))]
    assert values(warehouse.bronze.read(), "time") == [2]


def test_notification_with_stale_etag_gets_no_content_hash(spark, store, landing):
    write_landing_file(landing, "a.csv", TWO)
    etags = [md5(ONE), md5(TWO), None]
    notifications = [
        make_upload(n, "landing/a.csv", TWO) | {"etag": etag}
        for n, etag in enumerate(etags)
    ]
    inventory_df = make_df(spark, notifications, LANDING_FILES)
    folder = LandingFolder(
        spark, f"tagged://bucket{landing}", inventory_df, audits_missing=True
    )
    hashes = values(folder.inspect(folder.listing()), "upload_id", "content_sha256")
    assert hashes == [(0, None), (1, sha256(TWO)), (2, sha256(TWO))]
