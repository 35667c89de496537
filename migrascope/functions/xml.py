"""Guarded XML access.

Spark's ``xpath_*`` functions take a literal path and raise on text that is not well-formed XML, failing
the whole job.  Every XPath here is therefore evaluated only under ``when(well_formed, ...)``; the
well-formedness flag comes from an Arrow UDF running the expat parser (a small per-row
helper, no document leaves its task).  References to external DTDs are removed first so that
none is ever fetched over the network.
"""

from __future__ import annotations

import re
import sys

from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import BooleanType

# A DOCTYPE declaration, with an optional internal subset in brackets.
_DOCTYPE = r"<!DOCTYPE[^\[>]*(\[[^\]]*\])?\s*>"


def _well_formed(text: str | None) -> bool | None:
    if text is None:
        return None
    parser = expat.ParserCreate()
    try:
        parser.Parse(text, True)
    except expat.ExpatError:
        return False
    return True


@F.arrow_udf(BooleanType())
def xml_well_formed(docs: pa.Array) -> pa.Array:
    """True for well-formed XML, false otherwise, null for null input.

    One document at a time leaves the Arrow batch, so a worker never holds a second copy of all of them.
    """
    return pa.array((_well_formed(doc.as_py()) for doc in docs), pa.bool_())


def strip_doctype(c: Column) -> Column:
    """Remove DOCTYPE declarations so no external DTD is resolved."""
    return F.regexp_replace(c, _DOCTYPE, "")


# The start of a document up to the name in its DOCTYPE declaration, and the external DTD named after it.
_PROLOG = r"(?s)^((?:\s++|<\?.*?\?>|<!--.*?-->)*+<!DOCTYPE\s+[^\s\[>]+)"
_EXTERNAL_DTD = r"""\s+(?:SYSTEM|PUBLIC\s+(?:"[^"]*"|'[^']*'))\s+(?:"[^"]*"|'[^']*')"""


def without_external_dtd(c: Column) -> Column:
    """The document without the reference to an external DTD, which XPath functions would fetch; the rest stays."""
    return F.when(c.contains("<!DOCTYPE"), F.regexp_replace(c, _PROLOG + _EXTERNAL_DTD, "$1")).otherwise(c)


def xml_state(c: Column) -> Column:
    """``'null'``, ``'empty'``, ``'malformed'`` or ``'ok'`` for an XML text column."""
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(c == "", F.lit("empty"))
        .when(xml_well_formed(c), F.lit("ok"))
        .otherwise(F.lit("malformed"))
    )


def xpath_expr(func: str, doc: str, path: str) -> Column:
    """``func(doc, path)`` for one of Spark's xpath functions and a literal XPath 1.0 ``path``."""
    quoted = path.replace("\\", "\\\\").replace("'", "\\'")
    return F.expr(f"{func}(`{doc}`, '{quoted}')")


def guarded_xpath(ok: Column, func: str, doc: str, path: str) -> Column:
    """``func(doc, path)`` evaluated only where ``ok`` is true, else null."""
    return F.when(ok, xpath_expr(func, doc, path))


# Separator between fields of one XPath evaluation: two private-use characters, valid in XPath literals
# and practically absent from validator output.  Should a document's text contain them, the field count
# no longer matches and that document falls back to one evaluation per field, so results stay exact.
FIELD_SEP = "\ue000\ue001"


# The JDK's XPath compiler refuses expressions with more than 100 operators or 10 groups in parentheses, so
# fields are evaluated in chunks that stay below that.
_CHUNK_CHARS = 360
_CHUNK_GROUPS = 10
_GROUP = re.compile(r"(?<![\w-])\s*\(")


def _chunks(parts: list[str]) -> list[list[str]]:
    out: list[list[str]] = [[]]
    size = groups = 0
    for p in parts:
        more = len(_GROUP.findall(p))
        if out[-1] and (size + len(p) > _CHUNK_CHARS or groups + more > _CHUNK_GROUPS):
            out.append([])
            size = groups = 0
        out[-1].append(p)
        size += len(p)
        groups += more
    return out


def with_xpath_fields(df: DataFrame, ok: Column, doc: str, exprs: list[str], name: str) -> DataFrame:
    """Add ``name``: ``ARRAY<STRING>`` of several XPath 1.0 expressions, with one parse per chunk.

    Each expression is converted with ``string()`` (a node set gives its first node's text, a count its
    number, a boolean ``true``/``false``) and the results are joined by :data:`FIELD_SEP` in one
    ``concat`` per chunk, then split back in expression order.  Spark's xpath functions parse the
    document on every call, so this turns N parses into one per chunk.  The raw strings are computed in
    their own projection, which the optimizer keeps separate because later expressions read them more
    than once, so each document is evaluated once.  Null where ``ok`` is not true.
    """
    parts = [f"string({e})" for e in exprs]
    chunks = _chunks(parts)
    raw = [f"_{name}_raw{i}" for i in range(len(chunks))]
    for col_name, chunk in zip(raw, chunks):
        path = chunk[0] if len(chunk) == 1 else "concat(" + f", '{FIELD_SEP}', ".join(chunk) + ")"
        df = df.withColumn(col_name, F.when(ok, F.call_function("xpath_string", F.col(doc), F.lit(path))))
    arrays = []
    for col_name, chunk in zip(raw, chunks):
        if len(chunk) == 1:
            arrays.append(F.array(F.col(col_name)))
            continue
        fast = F.split(F.col(col_name), FIELD_SEP, -1)
        slow = F.array(*[F.call_function("xpath_string", F.col(doc), F.lit(p)) for p in chunk])
        arrays.append(F.when(F.size(fast) == len(chunk), fast).otherwise(slow))
    value = arrays[0] if len(arrays) == 1 else F.concat(*arrays)
    return df.withColumn(name, F.when(ok, value)).drop(*raw)


# Ship this module's task-side helpers with the UDFs themselves, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
