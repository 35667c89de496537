"""Column functions (Column -> Column) built from Spark's own expressions.

Everything here stays inside the JVM except :func:`xml_well_formed`, an Arrow-batched check used to keep
malformed XML away from Spark's ``xpath_*`` functions, which fail the whole job on such input.
"""

from migrascope.functions.text import (
    basename,
    hash_is_valid,
    java_bool,
    java_double,
    java_double_matches,
    java_trim,
    key_name,
    utc_day,
)
from migrascope.functions.checksum import checksum_by_name, md5_hex
from migrascope.functions.xml import guarded_xpath, strip_doctype, without_external_dtd, xml_state, xml_well_formed

__all__ = [
    "basename",
    "checksum_by_name",
    "guarded_xpath",
    "hash_is_valid",
    "java_bool",
    "java_double",
    "java_double_matches",
    "java_trim",
    "md5_hex",
    "strip_doctype",
    "utc_day",
    "xml_state",
    "without_external_dtd",
    "xml_well_formed",
]
