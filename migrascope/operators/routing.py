"""Storage backends: routing of file-list lines, locator decomposition and output destinations."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from migrascope.functions import basename

# Base URIs of the repository (Fedora) and WebDAV backends; everything else is the cluster file system.
FEDORA_URI = "http://fedora.repo.invalid:8080/fedora/get/"
WEBDAV_URI = "https://dav.store.invalid/webdav/"
QUARANTINE_DIR = "/quarantine/"
MIGRATED_DIR = "/migrated/"


def backend_of_line(line: Column, fedora: str = FEDORA_URI, webdav: str = WEBDAV_URI) -> Column:
    """``Fedora`` if the line contains the Fedora URI, else ``WebDAV`` for the WebDAV URI, else ``HDFS``."""
    return (
        F.when(line.contains(fedora), F.lit("Fedora"))
        .when(line.contains(webdav), F.lit("WebDAV"))
        .otherwise(F.lit("HDFS"))
    )


def locator(file: Column, fedora: str = FEDORA_URI, webdav: str = WEBDAV_URI) -> Column:
    """``STRUCT<backend, pid, datastream, member>`` of a repository locator, null for plain paths.

    Fedora locators are ``<uri><pid>/<datastream>``; WebDAV locators keep the path below the base URI.
    """
    is_fedora = file.startswith(fedora)
    is_webdav = file.startswith(webdav)
    rest = F.when(is_fedora, file.substr(F.lit(len(fedora) + 1), F.length(file)))
    pieces = F.split(rest, "/", -1)
    member = F.when(is_webdav, file.substr(F.lit(len(webdav) + 1), F.length(file)))
    return F.when(
        is_fedora | is_webdav,
        F.struct(
            F.when(is_fedora, F.lit("Fedora")).otherwise(F.lit("WebDAV")).alias("backend"),
            F.when(is_fedora, F.element_at(pieces, 1)).alias("pid"),
            F.when(is_fedora, F.try_element_at(pieces, F.lit(2))).alias("datastream"),
            member.alias("member"),
        ),
    )


def destination(backend: Column, success: Column, file: Column, loc: Column,
                fedora: str = FEDORA_URI, webdav: str = WEBDAV_URI) -> Column:
    """Where a migrated output goes.

    Fedora: the repository object ``<uri><pid>:<datastream>`` on success, the quarantine folder on
    failure; HDFS: the migrated folder; WebDAV: ``<uri>migrated/<name>``.  ``name`` is the input's base
    name with ``.jp2``.
    """
    name = F.concat(basename(file), F.lit(".jp2"))
    return (
        F.when((backend == "Fedora") & success,
               F.concat(F.lit(fedora), loc["pid"], F.lit(":"), loc["datastream"]))
        .when(backend == "Fedora", F.concat(F.lit(QUARANTINE_DIR), name))
        .when(backend == "HDFS", F.concat(F.lit(MIGRATED_DIR), name))
        .when(backend == "WebDAV", F.concat(F.lit(webdav), F.lit("migrated/"), name))
    )


def stored_output_name(input_path: Column, name: Column) -> Column:
    """Stored name of a workflow run's output: the input's base name, with ``.error`` if ``name`` ends so, else ``.zip``."""
    ending = F.when(name.endswith(".error"), ".error").otherwise(".zip")
    return F.concat(F.substring_index(input_path, "/", -1), ending)
